SELECT feed, row_id, column_name FROM raw_cells
WHERE cell IS NULL AND column_name IN ('trip_id', 'agency_name', 'payment_type')
