SELECT
    trip_id,
    row_id,
    if(loaded_at < '2025-07-01', 'base', 'increment') AS source_batch,
    agency_name,
    start_date,
    duration_days,
    total_amount
FROM trip_deliveries
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_batch, row_id) = 1
