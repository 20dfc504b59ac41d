WITH RECURSIVE routes AS MATERIALIZED (
    SELECT source, target, count(*) AS legs FROM (@between_cities(silver_legs)) GROUP BY ALL
),
cities AS MATERIALIZED (
    SELECT city, sum(arriving)::BIGINT AS legs_in, sum(leaving)::BIGINT AS legs_out,
        count(*) OVER () AS size
    FROM (
        SELECT source AS city, 0 AS arriving, legs AS leaving FROM routes
        UNION ALL SELECT target, legs, 0 FROM routes
    )
    GROUP BY city
),
scores AS (
    SELECT 0 AS step, *, 1 / size AS score FROM cities
    UNION ALL
    SELECT step + 1, city, legs_in, legs_out, size, 0.15 / size + 0.85 * (
        coalesce(received, 0) + sum(if(legs_out = 0, score, 0)) OVER () / size
    )
    FROM scores
    LEFT JOIN (
        SELECT target AS city, sum(score * legs / legs_out) AS received
        FROM scores JOIN routes ON source = city GROUP BY target
    ) USING (city)
    WHERE step < 20
)
SELECT city, legs_in, legs_out, score AS hub_score FROM scores WHERE step = 20
