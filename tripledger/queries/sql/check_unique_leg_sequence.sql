SELECT row_id, trip_key, leg_sequence, count(*) OVER (PARTITION BY trip_key, leg_sequence) AS copies
FROM silver_legs WHERE leg_sequence IS NOT NULL QUALIFY copies > 1
