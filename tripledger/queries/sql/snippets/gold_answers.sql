-- The seven answers for each scope of the tables trips, legs and payments.
SELECT
    scope,
    gold_table,
    row_number() OVER (
        PARTITION BY scope, gold_table ORDER BY figure DESC, subject NULLS LAST
    )::INT AS rank_no,
    subject,
    figure::DECIMAL(30, 2) AS figure
FROM (
    SELECT scope, 'top_agencies' AS gold_table, 5 AS k, min(agency_name) AS subject,
        sum(total_amount) AS figure
    FROM trips GROUP BY scope, @$1(agency_name)
    UNION ALL
    SELECT scope, 'top_destinations', 3, min(destination), @mean(total_amount)
    FROM trips JOIN legs USING (scope, trip_key) GROUP BY scope, @$1(destination)
    UNION ALL
    SELECT scope, 'longest_trip', 1, trip_id, duration_days FROM trips
    UNION ALL
    SELECT scope, 'top_payment_type', 1, min(payment_type), @mean(amount)
    FROM payments GROUP BY scope, @$1(payment_type)
    UNION ALL
    SELECT scope, 'top_transport_mode', 1, min(transport_mode), count(*)
    FROM legs GROUP BY scope, @$1(transport_mode)
    UNION ALL
    SELECT scope, 'top_destination_state', 1, min(destination_state), count(*)
    FROM legs GROUP BY scope, @$1(destination_state)
    UNION ALL
    SELECT scope, 'top_spender', 1, min(agency_name), sum(total_amount)
    FROM trips GROUP BY scope, @$1(agency_name)
)
QUALIFY rank_no <= k
