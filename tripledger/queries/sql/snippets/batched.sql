SELECT
    *,
    CASE WHEN loaded_at < '2025-01-01' THEN 1 WHEN loaded_at < '2025-07-01' THEN 2 ELSE 3 END
        AS batch_no,
    unnest(range(batch_no, 4)) AS scope
FROM $1
