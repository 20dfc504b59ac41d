SELECT
    feed,
    column_name,
    sum(cells)::BIGINT AS row_count,
    coalesce(sum(cells) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY cells DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (
    SELECT feed, column_name, cell, count(*) AS cells FROM raw_cells GROUP BY ALL
    UNION ALL
    SELECT table_name[5:], column_name, NULL, 0 FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND data_type = 'VARCHAR'
)
GROUP BY ALL
