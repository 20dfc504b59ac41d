SELECT row_id, trip_key, amount, loaded_at FROM silver_payments AS payment
WHERE NOT EXISTS (
    FROM trip_deliveries AS trip
    WHERE trip.trip_key = payment.trip_key AND trip.loaded_at <= payment.loaded_at + INTERVAL 35 DAY
)
