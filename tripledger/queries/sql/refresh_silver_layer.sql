SELECT 'trips' AS feed, (SELECT count(*) FROM raw_trips) AS raw_rows, count(*) AS silver_rows,
    count(DISTINCT trip_key) AS trip_keys, coalesce(@total(total_amount), 0) AS amount_sum
FROM silver_trips
UNION ALL
SELECT 'legs', (SELECT count(*) FROM raw_legs), count(*), count(DISTINCT trip_key), NULL
FROM silver_legs
UNION ALL
SELECT 'payments', (SELECT count(*) FROM raw_payments), count(*), count(DISTINCT trip_key),
    coalesce(@total(amount), 0)
FROM silver_payments
UNION ALL
SELECT 'tickets', (SELECT count(*) FROM raw_tickets), count(*), count(DISTINCT trip_key),
    coalesce(@total(fare), 0)
FROM silver_tickets
