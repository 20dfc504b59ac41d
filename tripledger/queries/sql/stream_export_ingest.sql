SELECT
    file_id,
    feed,
    CASE WHEN readable THEN 'loaded' ELSE 'failed' END AS status,
    count(record_no) AS rows_loaded,
    count(*) FILTER (malformed) AS malformed_rows,
    count(record_no) FILTER (trip_id IS NULL) AS rows_without_id
FROM feed_files LEFT JOIN delivered_rows USING (feed, file_id)
GROUP BY ALL
