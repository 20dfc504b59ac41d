SELECT * FROM (SELECT *, @whole(trip_id) AS trip_key FROM $1) WHERE trip_key IS NOT NULL
