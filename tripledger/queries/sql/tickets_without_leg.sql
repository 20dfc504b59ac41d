SELECT
    row_id, trip_key, origin, destination, fare,
    if(trip_key IN (SELECT trip_key FROM silver_legs), 'other_route', 'no_legs') AS finding
FROM (
    SELECT *, @fold(origin) AS source, @fold(destination) AS target
    FROM silver_tickets WHERE origin IS NOT NULL AND destination IS NOT NULL
)
ANTI JOIN (
    SELECT trip_key, @fold(origin) AS source, @fold(destination) AS target FROM silver_legs
) USING (trip_key, source, target)
