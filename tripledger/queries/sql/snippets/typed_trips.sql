SELECT
    *,
    coalesce(end_date - start_date, 0) AS duration_days,
    (per_diem_amount::DECIMAL(20, 2) + ticket_amount + refund_amount + other_amount)::DECIMAL(20, 2)
        AS total_amount,
    @whole(trip_id) AS trip_key
FROM (
    SELECT * REPLACE (
        @date(start_date) AS start_date,
        @date(end_date) AS end_date,
        @cleaned(per_diem_amount) AS per_diem_amount,
        @cleaned(ticket_amount) AS ticket_amount,
        @cleaned(refund_amount) AS refund_amount,
        @cleaned(other_amount) AS other_amount
    )
    FROM $1
    WHERE trip_id IS NOT NULL AND agency_name IS NOT NULL
)
