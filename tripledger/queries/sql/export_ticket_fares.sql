SELECT
    file_id,
    record_no,
    trip_key,
    @cleaned(fare) AS fare,
    CASE WHEN usual_fare NOTNULL THEN 'Valor da passagem' WHEN amount NOTNULL THEN 'Valor' END
        AS fare_header
FROM (@keyed(delivered_rows)) WHERE feed = 'tickets'
