WITH cities AS (
    SELECT @fold(destination_state) AS state, @fold(destination) AS name, count(*) AS legs
    FROM silver_legs WHERE destination IS NOT NULL GROUP BY ALL
)
SELECT
    state AS destination_state, name AS misspelling, legs AS misspelling_legs,
    suggestion, suggestion_legs
FROM cities
JOIN cities AS other(other_state, suggestion, suggestion_legs)
    ON state IS NOT DISTINCT FROM other_state
WHERE suggestion_legs > legs AND
@one_edit_from(suggestion)
QUALIFY row_number() OVER (PARTITION BY state, name ORDER BY suggestion_legs DESC, suggestion) = 1
