SELECT
    load_id, trip_key, payment_type, amount,
    count(*) AS copies,
    min(row_id) AS first_row_id,
    (sum(amount) - amount)::DECIMAL(30, 2) AS excess_amount
FROM silver_payments WHERE amount > 0
GROUP BY load_id, trip_key, payment_type, amount
HAVING copies > 1
