WITH all_rows AS (
    SELECT false AS appended, * FROM raw_rows
    UNION ALL BY NAME SELECT true AS appended, * FROM delivered_rows
),
children AS (@keyed(all_rows)),
silver AS (
    SELECT feed, total_amount AS figure FROM (@typed_trips(all_rows)) WHERE feed = 'trips'
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY appended, row_id, file_id, record_no
    ) = 1
    UNION ALL SELECT feed, NULL FROM children WHERE feed = 'legs'
    UNION ALL SELECT feed, @cleaned(amount) FROM children WHERE feed = 'payments' AND amount NOTNULL
    UNION ALL SELECT feed, @cleaned(fare) FROM children WHERE feed = 'tickets'
)
SELECT
    name AS feed,
    (SELECT count(*) FROM all_rows WHERE feed = name AND NOT appended) AS rows_before,
    (SELECT count(*) FROM all_rows WHERE feed = name AND appended) AS rows_appended,
    (SELECT count(*) FROM silver WHERE feed = name) AS silver_rows,
    CASE WHEN name <> 'legs' THEN coalesce((SELECT @total(figure) FROM silver WHERE feed = name), 0)
    END AS amount_sum
FROM (SELECT unnest(['trips', 'legs', 'payments', 'tickets']) AS name)
