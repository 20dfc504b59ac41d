SELECT
    feed,
    dropped.row_id,
    CASE
        WHEN dropped.trip_id IS NULL THEN 'missing_id'
        WHEN feed = 'trips' AND dropped.agency_name IS NULL THEN 'missing_agency'
        WHEN feed = 'payments' AND amount IS NULL THEN 'missing_amount'
        WHEN feed <> 'trips' THEN 'bad_id'
        ELSE 'duplicate'
    END AS drop_reason,
    CASE WHEN drop_reason = 'duplicate' THEN kept.row_id END AS kept_row_id
FROM (FROM raw_rows ANTI JOIN kept_row_ids USING (feed, row_id)) AS dropped
LEFT JOIN silver_trips AS kept USING (trip_id)
