SELECT
    delivery_id,
    feed,
    CASE bool_and(readable) WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'missing' END
        AS status,
    count(record_no) AS rows_loaded,
    count(*) FILTER (malformed) AS malformed_rows
FROM (
    SELECT DISTINCT delivery_id, unnest(['trips', 'legs', 'payments', 'tickets']) AS feed
    FROM export_files
)
LEFT JOIN (SELECT * EXCLUDE (content) FROM feed_files) USING (delivery_id, feed)
LEFT JOIN delivered_rows USING (feed, file_id)
GROUP BY ALL
