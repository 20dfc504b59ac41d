WITH trips AS (SELECT 1 AS scope, * FROM silver_trips),
legs AS (SELECT 1 AS scope, * FROM silver_legs),
payments AS (SELECT 1 AS scope, * FROM silver_payments)
SELECT * EXCLUDE (scope) FROM (@gold_answers(exact))
