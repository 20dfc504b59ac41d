SELECT
    feed,
    file_id,
    record_no,
    header_name,
    counts,
    len(cells) <> width AS malformed,
    coalesce(cells[place], '') AS written,
    CASE WHEN written NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN written END AS cell
FROM file_records JOIN file_headers USING (feed, file_id)
WHERE record_no > 0
