SELECT *, paid_sum / nullif(sum(paid_sum) OVER (PARTITION BY paying_agency), 0) AS payer_share
FROM (
    SELECT paying_agency, agency_name, count(*) AS payment_count, @total(amount) AS paid_sum
    FROM silver_payments
    LEFT JOIN (
        SELECT trip_key, arg_min(agency_name, trip_id) AS agency_name FROM silver_trips GROUP BY ALL
    ) USING (trip_key)
    GROUP BY ALL
)
