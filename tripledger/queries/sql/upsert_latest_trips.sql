SELECT
    trip_id, row_id, status, agency_name, start_date, end_date, total_amount,
    CASE
        WHEN loaded_at < '2025-07-01' THEN 'kept'
        WHEN min(loaded_at) OVER trip < '2025-07-01' THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM trip_deliveries
WINDOW trip AS (PARTITION BY trip_id)
QUALIFY row_id = max(row_id) OVER trip
