SELECT *, row_number() OVER (ORDER BY total_cost DESC, agency_name)::INT AS rank_no
FROM (
    SELECT agency_name, count(*) AS trip_count, @total(total_amount) AS total_cost
    FROM silver_trips GROUP BY ALL
)
