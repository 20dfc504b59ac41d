SELECT
    *,
    rank() OVER (ORDER BY reported_cost DESC)::INT AS reported_rank,
    rank() OVER (ORDER BY restated_cost DESC)::INT AS restated_rank
FROM (
    SELECT agency_name, count(*) AS trip_count, @total(total_amount) AS reported_cost,
        @total(restated) AS restated_cost
    FROM silver_trips
    JOIN (
        SELECT row_id, total_amount - refund_amount - refund_amount AS restated FROM restated_trips
    ) USING (row_id)
    GROUP BY ALL
)
