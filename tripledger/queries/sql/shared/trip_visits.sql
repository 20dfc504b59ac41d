SELECT destination, trip.trip_id, agency_name, total_amount, count(*) AS leg_count
FROM silver_trips AS trip JOIN silver_legs USING (trip_key)
WHERE destination IS NOT NULL
GROUP BY ALL
