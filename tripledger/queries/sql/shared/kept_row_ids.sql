SELECT 'trips' AS feed, row_id FROM silver_trips
UNION ALL SELECT 'legs', row_id FROM silver_legs
UNION ALL SELECT 'payments', row_id FROM silver_payments
UNION ALL SELECT 'tickets', row_id FROM silver_tickets
