SELECT
    agency_name,
    count(*) AS cancelled_trips,
    count(*) FILTER (paid > refunded) AS unsettled_trips,
    @total(paid) AS paid_sum,
    @total(refunded) AS refunded_sum,
    @total(outstanding) AS outstanding_sum
FROM (
    SELECT
        agency_name,
        coalesce(sum(amount) FILTER (@fold(payment_type) = 'restituicao'), 0) AS refunded,
        coalesce(sum(amount), 0) - refunded AS paid,
        greatest(paid - refunded, 0) AS outstanding
    FROM (
        SELECT trip_key, arg_min(agency_name, trip_id) AS agency_name
        FROM silver_trips WHERE trip_key IS NOT NULL GROUP BY trip_key
        HAVING count(*) = count(*) FILTER (@fold(status) = 'nao realizada')
    )
    LEFT JOIN silver_payments USING (trip_key)
    GROUP BY trip_key, agency_name
)
GROUP BY agency_name
