SELECT feed, row_id, column_name, 'too_long' AS problem FROM raw_cells
WHERE length(cell) > CASE
    WHEN column_name = 'urgent' THEN 5
    WHEN column_name IN ('trip_id', 'proposal_number', 'agency_code') THEN 20
    WHEN column_name IN ('origin_state', 'destination_state') THEN 40
    WHEN column_name IN ('status', 'transport_mode', 'payment_type') THEN 50
    WHEN column_name IN ('origin_country', 'destination_country') THEN 60
    WHEN column_name IN ('origin', 'destination') THEN 80
    WHEN column_name IN ('agency_name', 'traveler_name', 'job_title') THEN 255
    WHEN column_name IN ('paying_agency', 'paying_unit') THEN 255
    WHEN column_name IN ('destinations', 'reason') THEN 4000
END
UNION ALL
SELECT feed, row_id, column_name, 'out_of_range' FROM raw_cells
WHERE (column_name LIKE '%amount' OR column_name IN ('fare', 'service_fee', 'per_diem_count'))
    AND @is_amount(cell)
    AND (abs(@signed(cell)) >= 100000000 OR abs(try_cast(replace(cell, ',', '.') AS DOUBLE)) > 1e9)
