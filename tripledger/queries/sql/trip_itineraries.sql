WITH numbered AS (
    SELECT * FROM silver_legs WHERE leg_sequence IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trip_key, leg_sequence)
),
itineraries AS (
    SELECT
        trip_key,
        count(*) AS leg_count,
        first(origin ORDER BY leg_sequence) AS first_origin,
        last(destination ORDER BY leg_sequence) AS last_destination,
        count(*) FILTER (@fold(origin) <> @fold(arrived_at)) AS break_count
    FROM (
        SELECT *, lag(destination) OVER (PARTITION BY trip_key ORDER BY leg_sequence) AS arrived_at
        FROM numbered
    )
    GROUP BY trip_key
)
SELECT *, @fold(first_origin) = @fold(last_destination) AS round_trip FROM itineraries
