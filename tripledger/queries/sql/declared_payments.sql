SELECT
    row_number() OVER (ORDER BY row_id) AS payment_id,
    row_id,
    trip_key,
    * EXCLUDE (row_id, load_id, loaded_at, trip_id, trip_key) REPLACE (@signed(amount) AS amount)
FROM (@keyed(raw_payments))
