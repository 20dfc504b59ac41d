SELECT feed, header_name, written AS token, count(*) AS cell_count
FROM file_cells WHERE cell IS NULL GROUP BY ALL
