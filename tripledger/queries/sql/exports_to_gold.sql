WITH trip_rows AS (SELECT * EXCLUDE (destination) FROM delivered_rows WHERE feed = 'trips'),
children AS (@keyed(delivered_rows)),
trips AS (
    SELECT 1 AS scope, * FROM (@typed_trips(trip_rows))
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY file_id, record_no) = 1
),
legs AS (SELECT 1 AS scope, * FROM children WHERE feed = 'legs'),
payments AS (
    SELECT 1 AS scope, payment_type, @cleaned(amount) AS amount
    FROM children WHERE feed = 'payments' AND children.amount IS NOT NULL
)
SELECT * EXCLUDE (scope) FROM (@gold_answers(exact))
