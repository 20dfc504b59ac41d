SELECT
    trip.trip_id,
    start_date,
    end_date,
    count(*) AS leg_count,
    count(*) FILTER (origin_date < start_date) AS early_legs,
    count(*) FILTER (origin_date > end_date) AS late_legs,
    max(greatest(start_date - origin_date, origin_date - end_date))::INT AS max_days_off
FROM silver_trips AS trip JOIN silver_legs USING (trip_key)
WHERE start_date <= end_date AND origin_date IS NOT NULL
GROUP BY ALL
HAVING early_legs + late_legs > 0
