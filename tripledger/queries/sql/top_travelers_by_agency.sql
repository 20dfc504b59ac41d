SELECT
    agency_name,
    row_number() OVER (PARTITION BY agency_name ORDER BY total_cost DESC, traveler_name)::INT
        AS rank_no,
    * EXCLUDE (agency_name)
FROM (
    SELECT agency_name, traveler_name, count(*) AS trip_count,
        sum(duration_days)::BIGINT AS total_days, @total(total_amount) AS total_cost
    FROM silver_trips WHERE traveler_name <> 'NOME RESERVADO' GROUP BY ALL
)
QUALIFY rank_no <= 5
