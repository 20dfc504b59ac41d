SELECT feed, row_id, column_name, @signed(cell) AS signed_amount FROM raw_cells
WHERE column_name IN ('per_diem_amount', 'per_diem_count', 'amount', 'fare', 'service_fee')
    AND signed_amount < 0
