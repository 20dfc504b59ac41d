WITH trips AS (
    SELECT unnest([1, 2]) AS scope,
        * REPLACE ((total_amount - 2 * refund_amount::DECIMAL(20, 2)) AS total_amount)
    FROM restated_trips
),
-- Scope 2 has one leg per trip and destination, and answers for the destinations alone.
legs AS (
    SELECT 1 AS scope, * FROM silver_legs
    UNION ALL SELECT DISTINCT ON (trip_key, destination) 2, * FROM silver_legs
),
payments AS (
    SELECT 1 AS scope, payment_type, @cleaned(written) AS amount
    FROM (SELECT payment_type, @without_thousands(amount) AS written FROM (@keyed(raw_payments)))
    WHERE written IS NOT NULL
)
SELECT * EXCLUDE (scope) FROM (@gold_answers(exact))
WHERE (scope = 2) = (gold_table = 'top_destinations')
