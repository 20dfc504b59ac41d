SELECT
    row_number() OVER (ORDER BY row_id) AS ticket_id,
    row_id,
    trip_key,
    * EXCLUDE (row_id, load_id, loaded_at, trip_id, trip_key) REPLACE (
        @signed(fare) AS fare, @signed(service_fee) AS service_fee, @date(issue_date) AS issue_date
    )
FROM (@keyed(raw_tickets))
