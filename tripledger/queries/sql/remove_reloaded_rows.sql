WITH contents AS (
    SELECT feed, row_id, list(cell ORDER BY column_name) AS content FROM raw_cells GROUP BY ALL
)
SELECT
    feed,
    load_id,
    count(*) AS row_count,
    count(*) FILTER (reloaded) AS reloaded_rows,
    count(*) FILTER (NOT reloaded) AS kept_rows
FROM (
    SELECT feed, load_id, load_id > min(load_id) OVER (PARTITION BY feed, content) AS reloaded
    FROM raw_rows JOIN contents USING (feed, row_id)
)
GROUP BY ALL
