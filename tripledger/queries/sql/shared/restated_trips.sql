WITH without_thousands AS (
    SELECT
        * EXCLUDE (per_diem_amount, ticket_amount, refund_amount, other_amount),
        CASE WHEN contains(COLUMNS('.*_amount'), ',')
            THEN replace(COLUMNS('.*_amount'), '.', '')
            ELSE COLUMNS('.*_amount')
        END AS "\0"
    FROM raw_trips SEMI JOIN silver_trips USING (row_id)
)
@typed_trips(without_thousands)
