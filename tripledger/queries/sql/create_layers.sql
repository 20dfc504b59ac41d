SELECT 'raw_' || feed AS table_name, 'raw' AS layer, raw_columns AS column_count,
    (SELECT count(*) FROM raw_rows WHERE raw_rows.feed = _.feed) AS row_count
FROM (VALUES ('trips', 21), ('legs', 13), ('payments', 9), ('tickets', 14)) AS _(feed, raw_columns)
UNION ALL
SELECT 'silver_' || feed, 'silver', silver_columns, 0
FROM (VALUES ('trips', 19), ('legs', 5), ('payments', 3), ('tickets', 2)) AS _(feed, silver_columns)
