SELECT date_trunc('month', origin_date)::DATE AS travel_month, transport_mode, destination_state,
    count(*) AS leg_count
FROM silver_legs GROUP BY ALL
