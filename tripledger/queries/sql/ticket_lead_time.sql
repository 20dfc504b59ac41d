SELECT
    CASE @fold(urgent) WHEN 'sim' THEN 'urgent' WHEN 'nao' THEN 'regular' ELSE 'unknown' END
        AS urgency,
    CASE
        WHEN lead_days >= 30 THEN '30+'
        WHEN lead_days >= 15 THEN '15-29'
        WHEN lead_days >= 7 THEN '7-14'
        WHEN lead_days >= 3 THEN '3-6'
        WHEN lead_days >= 0 THEN '0-2'
        WHEN lead_days < 0 THEN 'after_start'
        ELSE 'unknown'
    END AS lead_band,
    count(*) AS ticket_count,
    @total(fare) AS fare_sum,
    @mean(fare) AS avg_fare
FROM (
    SELECT urgent, fare, start_date - issue_date AS lead_days
    FROM silver_tickets JOIN silver_trips USING (trip_key) WHERE fare > 0
)
GROUP BY ALL
