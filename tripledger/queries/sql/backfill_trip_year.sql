SELECT year(start_date)::INT AS start_year, count(*) AS trip_count,
    @total(total_amount) AS total_cost
FROM (
    SELECT start_date, total_amount FROM silver_trips WHERE year(start_date) IS DISTINCT FROM 2025
    UNION ALL
    SELECT start_date, total_amount FROM restated_trips WHERE year(start_date) = 2025
)
GROUP BY ALL
