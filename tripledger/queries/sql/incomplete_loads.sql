WITH counts AS (
    SELECT load_id, child AS feed, count(*) FILTER (feed = child) AS row_count,
        count(*) FILTER (feed = 'trips') AS trip_rows
    FROM raw_rows, unnest(['legs', 'payments', 'tickets']) AS children(child)
    GROUP BY load_id, child
),
usual AS (
    SELECT feed, row_count AS usual_rows, trip_rows AS usual_trips FROM counts WHERE trip_rows > 0
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY row_count / trip_rows)
        = ceil(count(*) OVER (PARTITION BY feed) / 2)
),
judged AS (
    SELECT *, 4 * row_count * usual_trips < 3 * usual_rows * trip_rows AS low
    FROM counts LEFT JOIN usual USING (feed)
)
SELECT
    load_id, feed, row_count, trip_rows,
    usual_rows / usual_trips AS usual_ratio,
    usual_ratio * trip_rows AS expected_rows,
    CASE
        WHEN trip_rows = 0 THEN 'no_trips'
        WHEN NOT low THEN 'ok'
        WHEN row_count = 0 THEN 'missing'
        WHEN bool_and(low) OVER (PARTITION BY load_id) THEN 'all_low'
        ELSE 'short'
    END AS finding
FROM judged
