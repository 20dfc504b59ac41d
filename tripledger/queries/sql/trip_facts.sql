SELECT
    trip_id, agency_name, start_date, total_amount,
    (SELECT count(*) FROM silver_legs WHERE trip_key = trip.trip_key) AS leg_count,
    (SELECT count(DISTINCT destination) FROM silver_legs WHERE trip_key = trip.trip_key)
        AS destination_count,
    (SELECT count(*) FROM silver_tickets WHERE trip_key = trip.trip_key) AS ticket_count,
    coalesce((SELECT @total(fare) FROM silver_tickets WHERE trip_key = trip.trip_key), 0)
        AS fare_sum,
    (SELECT count(*) FROM silver_payments WHERE trip_key = trip.trip_key) AS payment_count,
    coalesce((SELECT @total(amount) FROM silver_payments WHERE trip_key = trip.trip_key), 0)
        AS paid_sum
FROM silver_trips AS trip
