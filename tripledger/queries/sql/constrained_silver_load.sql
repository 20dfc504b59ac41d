WITH by_cells AS (
    SELECT
        feed,
        row_id,
        load_id,
        trip_id,
        @whole(trip_id) AS trip_key,
        try_cast(@whole(leg_sequence) AS INT) AS sequence_no,
        CASE
            WHEN feed || row_id IN (SELECT feed || row_id FROM missing_cells) THEN 'not_null'
            WHEN feed || row_id IN (SELECT feed || row_id FROM oversized_cells) THEN 'type_bounds'
            WHEN feed || row_id IN (SELECT feed || row_id FROM negative_cells) THEN 'negative'
        END AS flaw
    FROM raw_rows
),
by_parent AS (
    SELECT * REPLACE (coalesce(flaw, CASE WHEN feed <> 'trips' AND NOT EXISTS (
        FROM by_cells AS trip
        WHERE trip.feed = 'trips' AND trip.flaw IS NULL AND trip.trip_key = child.trip_key
    ) THEN 'foreign_key' END) AS flaw)
    FROM by_cells AS child
),
judged AS (
    SELECT feed, load_id, CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN feed = 'trips' AND row_id > min(row_id) OVER (PARTITION BY feed, flaw, trip_id)
            THEN 'duplicate_key'
        WHEN feed = 'legs' AND sequence_no IS NOT NULL
            AND row_id > min(row_id) OVER (PARTITION BY feed, flaw, trip_key, sequence_no)
            THEN 'duplicate_key'
        ELSE 'accepted'
    END AS outcome
    FROM by_parent
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
