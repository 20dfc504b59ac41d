WITH stated AS (
    SELECT trip_key, 'per_diem' AS comparison, @total(per_diem_amount) AS stated_amount
    FROM silver_trips GROUP BY ALL
    UNION ALL
    SELECT trip_key, 'tickets', @total(ticket_amount) FROM silver_trips GROUP BY ALL
),
booked AS (
    SELECT trip_key, 'per_diem' AS comparison, @total(amount) AS booked_amount
    FROM silver_payments WHERE @fold(payment_type) = 'diarias' GROUP BY ALL
    UNION ALL
    SELECT trip_key, 'tickets', @total(fare) FROM silver_tickets GROUP BY ALL
)
SELECT *, (coalesce(booked_amount, 0) - coalesce(stated_amount, 0))::DECIMAL(30, 2) AS difference
FROM stated FULL JOIN booked USING (trip_key, comparison)
WHERE trip_key IS NOT NULL AND difference <> 0
