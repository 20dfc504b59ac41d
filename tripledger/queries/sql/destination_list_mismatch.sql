WITH entries AS (
    SELECT trip_id, trip_key, split_part(entry, '/', 1) AS written, @fold(written) AS city
    FROM (SELECT *, unnest(string_split(destinations, ',')) AS entry FROM silver_trips)
    WHERE contains(entry, '/')
),
trips AS (
    SELECT trip_id, trip_key, list(DISTINCT city) AS listed FROM entries WHERE city <> '' GROUP BY ALL
),
itineraries AS (
    SELECT trip_key, count(*) AS legs, list(DISTINCT city) FILTER (city <> '') AS reached,
        first(@fold(origin) ORDER BY leg_sequence NULLS LAST, row_id) AS home
    FROM (SELECT *, @fold(destination) AS city FROM silver_legs) GROUP BY trip_key
)
FROM (
    SELECT
        trip_id,
        coalesce(legs, 0) AS leg_count,
        nullif(array_to_string(list_sort([
            city FOR city IN listed IF NOT list_contains(coalesce(reached, []), city)
        ]), ', '), '') AS not_reached,
        nullif(array_to_string(list_sort([
            city FOR city IN reached IF NOT list_contains(listed, city) AND city IS DISTINCT FROM home
        ]), ', '), '') AS not_listed
    FROM trips LEFT JOIN itineraries USING (trip_key)
)
WHERE not_reached IS NOT NULL OR not_listed IS NOT NULL
