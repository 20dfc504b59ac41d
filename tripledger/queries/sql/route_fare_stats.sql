SELECT
    * EXCLUDE (fares),
    len(fares) AS ticket_count,
    fares[1] AS min_fare,
    fares[(ticket_count + 1) // 2] AS median_fare,
    fares[(9 * ticket_count + 9) // 10] AS p90_fare,
    fares[-1] AS max_fare,
    list_sum([greatest(fare - median_fare, 0) FOR fare IN fares])::DECIMAL(30, 2) AS excess_sum
FROM (
    SELECT @fold(origin) AS origin, @fold(destination) AS destination,
        @fold(transport_mode) AS transport_mode, list(fare ORDER BY fare) AS fares
    FROM silver_tickets WHERE fare > 0 AND origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY 1, 2, 3
)
