SELECT feed, file_id, record_no, [
    CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(record || ';', '((?:[^";]|"[^"]*")*);', 1)
] AS cells
FROM (
    SELECT feed, file_id, unnest(records) AS record,
        generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT feed, file_id, regexp_extract_all(content, '(?:[^"\n]|"[^"]*")+') AS records
        FROM feed_files WHERE readable
    )
)
