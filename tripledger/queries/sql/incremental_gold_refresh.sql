WITH trips AS (
    SELECT * FROM (@batched(trip_deliveries))
    QUALIFY row_number() OVER (PARTITION BY scope, trip_id ORDER BY batch_no, row_id) = 1
),
legs AS (@batched(silver_legs)),
payments AS (@batched(silver_payments))
SELECT scope::INT AS batch_no, * EXCLUDE (scope) FROM (@gold_answers(exact))
