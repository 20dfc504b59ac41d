SELECT destination, count(*) AS pair_count, @total(total_amount) AS cost_sum,
    @mean(total_amount) AS avg_cost
FROM silver_trips JOIN silver_legs USING (trip_key) GROUP BY ALL
