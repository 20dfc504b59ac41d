SELECT
    destination,
    row_number() OVER (PARTITION BY destination ORDER BY total_amount DESC, trip_id)::INT
        AS rank_no,
    * EXCLUDE (destination)
FROM trip_visits QUALIFY rank_no <= 3
