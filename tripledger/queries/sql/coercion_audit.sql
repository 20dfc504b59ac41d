SELECT
    feed,
    column_name,
    CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN column_name LIKE '%date' THEN if(@date(cell) IS NULL, 'unreadable', 'ok')
        WHEN @signed(cell) IS NULL THEN 'unreadable'
        WHEN @signed(cell) < 0 THEN 'negative'
        ELSE 'ok'
    END AS outcome,
    count(*) AS cell_count,
    min(cell) AS example
FROM raw_cells SEMI JOIN kept_row_ids USING (feed, row_id)
WHERE column_name LIKE '%amount' OR column_name IN ('start_date', 'end_date', 'fare')
GROUP BY ALL
