SELECT
    *,
    ((running_amount * 100)::HUGEINT // 5000000
        - ((running_amount - amount) * 100)::HUGEINT // 5000000)::BIGINT AS hits
FROM (
    SELECT row_id, trip_key, amount,
        sum(amount) OVER (ORDER BY row_id)::DECIMAL(30, 2) AS running_amount
    FROM silver_payments
)
WHERE hits > 0
