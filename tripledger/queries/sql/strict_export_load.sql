WITH counted AS (
    SELECT
        file_id,
        max(record_no) AS records,
        min(record_no) FILTER (len(cells) > width) AS bad_record_no,
        (min_by(len(cells), record_no) FILTER (len(cells) > width))::INT AS record_cells,
        (min(width) FILTER (len(cells) > width))::INT AS header_cells
    FROM file_records JOIN (SELECT DISTINCT file_id, width FROM file_headers) USING (file_id)
    GROUP BY file_id
)
SELECT
    file_id,
    feed,
    CASE WHEN NOT readable THEN 'failed' WHEN bad_record_no > 0 THEN 'rejected' ELSE 'loaded' END
        AS status,
    CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded,
    bad_record_no,
    record_cells,
    header_cells
FROM feed_files LEFT JOIN counted USING (file_id)
