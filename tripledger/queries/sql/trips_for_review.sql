SELECT
    trip_id, agency_name, duration_days, total_amount, duration_limit, cost_limit,
    CASE
        WHEN duration_days > duration_limit AND total_amount > cost_limit THEN 'both'
        WHEN duration_days > duration_limit THEN 'long'
        WHEN total_amount > cost_limit THEN 'costly'
    END AS finding
FROM silver_trips
JOIN (
    SELECT
        agency_name,
        list(duration_days ORDER BY duration_days)[(95 * count(*) + 99) // 100] AS duration_limit,
        list(total_amount ORDER BY total_amount)[(95 * count(*) + 99) // 100] AS cost_limit
    FROM silver_trips GROUP BY agency_name
) USING (agency_name)
WHERE finding IS NOT NULL
