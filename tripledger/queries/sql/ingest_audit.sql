SELECT
    feed,
    load_id,
    count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY feed ORDER BY load_id)::BIGINT AS running_total,
    min(loaded_at) AS started_at,
    max(loaded_at) AS finished_at
FROM raw_rows GROUP BY feed, load_id
