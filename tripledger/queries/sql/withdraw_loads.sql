WITH fallen_back AS (
    FROM trip_deliveries WHERE load_id NOT IN (10, 18)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trip_id)
),
children AS (
    SELECT 'legs' AS feed, load_id, NULL::DECIMAL(20, 2) AS amount FROM silver_legs
    UNION ALL SELECT 'payments', load_id, amount FROM silver_payments
    UNION ALL SELECT 'tickets', load_id, fare FROM silver_tickets
),
counted AS (
    SELECT 'before' AS kind, feed, amount FROM children
    UNION ALL SELECT 'after', feed, amount FROM children WHERE load_id NOT IN (10, 18)
    UNION ALL SELECT 'before', 'trips', total_amount FROM silver_trips
    UNION ALL SELECT 'after', 'trips', total_amount FROM fallen_back
    UNION ALL SELECT 'replaced', 'trips', NULL FROM fallen_back ANTI JOIN silver_trips USING (row_id)
    UNION ALL SELECT 'withdrawn', feed, NULL FROM raw_rows WHERE load_id IN (10, 18)
)
SELECT
    feed,
    count(*) FILTER (kind = 'withdrawn') AS withdrawn_rows,
    count(*) FILTER (kind = 'before') AS silver_before,
    count(*) FILTER (kind = 'after') AS silver_after,
    count(*) FILTER (kind = 'replaced') AS replaced_rows,
    CASE WHEN feed <> 'legs' THEN coalesce(sum(amount) FILTER (kind = 'before'), 0) END::DECIMAL(30, 2)
        AS amount_before,
    CASE WHEN feed <> 'legs' THEN coalesce(sum(amount) FILTER (kind = 'after'), 0) END::DECIMAL(30, 2)
        AS amount_after
FROM unnest(['trips', 'legs', 'payments', 'tickets']) AS feeds(feed) LEFT JOIN counted USING (feed)
GROUP BY feed
