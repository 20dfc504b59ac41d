SELECT
    feed,
    file_id,
    regexp_replace(replace(replace(name, '"', ''), chr(160), ' '), '^\s+|\s+$', '', 'g')
        AS header_name,
    place,
    width,
    -- Of equal headers, only the first is loaded.
    place = min(place) OVER (PARTITION BY file_id, header_name) AS counts
FROM (
    SELECT feed, file_id, unnest(cells) AS name, generate_subscripts(cells, 1) AS place,
        len(cells) AS width
    FROM file_records WHERE record_no = 0
)
