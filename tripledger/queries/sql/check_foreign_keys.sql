SELECT * FROM (
    SELECT 'legs' AS feed, row_id, trip_key FROM silver_legs
    UNION ALL SELECT 'payments', row_id, trip_key FROM silver_payments
    UNION ALL SELECT 'tickets', row_id, trip_key FROM silver_tickets
) ANTI JOIN silver_trips USING (trip_key)
