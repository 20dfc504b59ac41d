SELECT row_id, trip_id, 'null_key' AS problem, NULL::BIGINT AS copies
FROM raw_trips WHERE trip_id IS NULL
UNION ALL
SELECT row_id, trip_id, 'duplicate_key', count(trip_id) OVER (PARTITION BY trip_id) AS copies
FROM raw_trips QUALIFY copies > 1
