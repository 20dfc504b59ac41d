WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY trip_id ORDER BY row_id) AS opens
    FROM (
        SELECT *, (status, agency_name, start_date, end_date, total_amount) AS state
        FROM trip_deliveries
    )
),
versions AS (
    SELECT
        trip_id, version_no, status, agency_name, start_date, end_date, total_amount,
        arg_min(loaded_at, row_id) AS valid_from,
        count(*) AS row_count
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY trip_id ORDER BY row_id)::INT AS version_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (row_count),
    lead(valid_from) OVER (PARTITION BY trip_id ORDER BY version_no) AS valid_to,
    row_count
FROM versions
