WITH names AS (
    SELECT agency_code, @fold(agency_name) AS stated_name, count(*) AS trip_count,
        @total(total_amount) AS total_cost
    FROM silver_trips GROUP BY ALL
)
SELECT agency_code, usual_name, stated_name, trip_count, total_cost
FROM names
JOIN (
    SELECT agency_code, first(stated_name ORDER BY trip_count DESC, stated_name) AS usual_name
    FROM names GROUP BY ALL
) USING (agency_code)
WHERE stated_name <> usual_name
