SELECT
    *,
    sum(trip_count) OVER (PARTITION BY start_month ORDER BY months_late)
        / sum(trip_count) OVER (PARTITION BY start_month) AS share_arrived
FROM (
    SELECT
        date_trunc('month', start_date)::DATE AS start_month,
        date_diff('month', start_date, loaded_at::DATE)::INT AS months_late,
        count(*) AS trip_count,
        @total(total_amount) AS total_cost
    FROM silver_trips WHERE start_date IS NOT NULL GROUP BY ALL
)
