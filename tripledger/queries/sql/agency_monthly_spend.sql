WITH months AS (
    SELECT agency_name, date_trunc('month', start_date)::DATE AS start_month,
        count(*) AS trip_count, @total(total_amount) AS total_cost
    FROM silver_trips WHERE start_date IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    sum(total_cost) OVER (
        PARTITION BY agency_name, year(start_month) ORDER BY start_month
    )::DECIMAL(30, 2) AS year_to_date,
    (total_cost - (
        SELECT total_cost FROM months
        WHERE agency_name = this.agency_name AND start_month = this.start_month - INTERVAL 1 MONTH
    ))::DECIMAL(30, 2) AS cost_change,
    rank() OVER (PARTITION BY start_month ORDER BY total_cost DESC)::INT AS month_rank
FROM months AS this
