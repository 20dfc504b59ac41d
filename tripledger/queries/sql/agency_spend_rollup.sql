SELECT
    CASE grouping(agency_name, start_year, status)
        WHEN 0 THEN 'status' WHEN 1 THEN 'year' WHEN 3 THEN 'agency' ELSE 'all'
    END AS rollup_level,
    agency_name,
    start_year,
    status,
    count(*) AS trip_count,
    @total(per_diem_amount) AS per_diem_sum,
    @total(ticket_amount) AS ticket_sum,
    @total(refund_amount) AS refund_sum,
    @total(other_amount) AS other_sum,
    @total(total_amount) AS total_cost
FROM (SELECT *, year(start_date)::INT AS start_year FROM silver_trips)
GROUP BY ROLLUP (agency_name, start_year, status)
HAVING trip_count > 0
