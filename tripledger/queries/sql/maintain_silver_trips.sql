WITH deliveries AS (
    SELECT trip_id, row_id, loaded_at, agency_name, start_date, total_amount FROM trip_deliveries
),
merged AS (
    FROM deliveries WHERE loaded_at < '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at >= '2025-01-01', row_id) = 1
),
streamed AS (FROM deliveries SEMI JOIN silver_trips USING (row_id)),
backfilled AS (
    SELECT streamed.* REPLACE (
        CASE WHEN year(streamed.start_date) = 2025 THEN restated.total_amount
            ELSE streamed.total_amount END AS total_amount
    )
    FROM streamed JOIN restated_trips AS restated USING (row_id)
),
upserted AS (
    FROM (
        SELECT *, 0 AS turn FROM backfilled
        UNION ALL SELECT *, 1 FROM deliveries WHERE loaded_at >= '2025-07-01'
    )
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY row_id DESC, turn) = 1
),
costs AS (
    SELECT stage, agency_name, count(*) AS trip_count, @total(total_amount) AS total_cost,
        row_number() OVER (PARTITION BY stage ORDER BY sum(total_amount) DESC, agency_name) AS place
    FROM (
        SELECT 'refresh' AS stage, * FROM merged WHERE loaded_at < '2025-01-01'
        UNION ALL SELECT 'merge', * FROM merged
        UNION ALL SELECT unnest(['stream', 'rebuild']), * FROM streamed
        UNION ALL SELECT 'backfill', * FROM backfilled
        UNION ALL SELECT 'upsert', * EXCLUDE (turn) FROM upserted
    )
    GROUP BY stage, agency_name
)
SELECT * EXCLUDE (place), CASE WHEN place <= 5 THEN place::INT END AS gold_rank FROM costs
