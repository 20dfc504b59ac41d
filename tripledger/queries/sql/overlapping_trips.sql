SELECT
    trip_id, agency_name, traveler_name, start_date, busy_until,
    (least(end_date, busy_until) - start_date)::INT AS overlap_days
FROM (
    SELECT *, max(end_date) OVER (
        PARTITION BY agency_name, traveler_name ORDER BY start_date, end_date, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM silver_trips WHERE start_date <= end_date AND traveler_name <> 'NOME RESERVADO'
)
WHERE start_date < busy_until
