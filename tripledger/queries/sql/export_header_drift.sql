SELECT
    feed,
    header_name,
    count(*) AS files_with,
    any_value(files) - count(*) AS files_without,
    min(file_id) AS first_file_id,
    min(place)::INT AS min_position,
    max(place)::INT AS max_position
FROM (FROM file_headers WHERE counts)
JOIN (SELECT feed, count(*) AS files FROM feed_files WHERE readable GROUP BY feed) USING (feed)
GROUP BY ALL
