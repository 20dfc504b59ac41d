SELECT *, rank() OVER (ORDER BY avg_cost DESC)::INT AS cost_rank
FROM (
    SELECT destination, count(*) AS trip_count, @mean(total_amount) AS avg_cost
    FROM trip_visits GROUP BY ALL
)
