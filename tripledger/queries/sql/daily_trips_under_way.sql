SELECT
    agency_name,
    travel_day,
    count(*) AS trips_under_way,
    count(*) FILTER (travel_day = start_date) AS trips_starting,
    count(*) FILTER (travel_day = end_date) AS trips_ending
FROM (
    SELECT agency_name, start_date, end_date,
        start_date + unnest(range(duration_days + 1))::INT AS travel_day
    FROM silver_trips WHERE start_date <= end_date
)
GROUP BY ALL
