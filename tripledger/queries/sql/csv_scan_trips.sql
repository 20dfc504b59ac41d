SELECT * EXCLUDE (
    feed, destination, destination_state, transport_mode, payment_type, amount, usual_fare, fare
)
FROM delivered_rows WHERE feed = 'trips'
