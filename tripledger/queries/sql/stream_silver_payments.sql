SELECT
    row_id,
    CASE
        WHEN payment.trip_id IS NULL THEN 'missing_id'
        WHEN payment.amount IS NULL THEN 'missing_amount'
        WHEN kept.trip_key IS NULL THEN 'bad_id'
        ELSE 'kept'
    END AS outcome,
    kept.trip_key,
    payment.payment_type,
    kept.amount
FROM raw_payments AS payment LEFT JOIN silver_payments AS kept USING (row_id)
