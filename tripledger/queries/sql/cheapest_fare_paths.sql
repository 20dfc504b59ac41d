WITH RECURSIVE routes AS MATERIALIZED (
    SELECT source, target, count(*) AS tickets,
        list(fare ORDER BY fare)[(count(*) + 1) // 2] AS fare
    FROM (@between_cities(silver_tickets)) WHERE fare > 0 GROUP BY source, target
),
hub AS (SELECT source FROM routes GROUP BY source ORDER BY sum(tickets) DESC, source LIMIT 1),
-- Each step holds the best path to every city reached so far.
paths AS (
    SELECT 0 AS step, source AS city, 0::DECIMAL(30, 2) AS path_fare, 0 AS hops FROM hub
    UNION ALL
    SELECT * FROM (
        SELECT * FROM (
            SELECT step + 1 AS step, city, path_fare, hops FROM paths
            UNION ALL
            SELECT step + 1, target, path_fare + fare, hops + 1
            FROM paths JOIN routes ON source = city
        )
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY path_fare, hops) = 1
    )
    QUALIFY max(hops) OVER () = step
)
SELECT city, path_fare, hops, fare AS direct_fare
FROM paths LEFT JOIN (FROM routes SEMI JOIN hub USING (source)) ON target = city
WHERE step = (SELECT max(step) FROM paths)
