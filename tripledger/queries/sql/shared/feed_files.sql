SELECT *, regexp_matches(content, '[^\n]') AND len(string_split(content, '"')) & 1 = 1 AS readable
FROM (
    SELECT
        file_id,
        delivery_id,
        CASE file_name
            WHEN '2025_Viagem.csv' THEN 'trips'
            WHEN '2025_Trecho.csv' THEN 'legs'
            WHEN '2025_Pagamento.csv' THEN 'payments'
            WHEN '2025_Passagem.csv' THEN 'tickets'
        END AS feed,
        -- In Latin-1 each byte is its own code point.
        replace(coalesce(array_to_string([
            chr(('0x' || byte)::INT)
            FOR byte IN regexp_extract_all(regexp_replace(hex(file_bytes), '^EFBBBF', ''), '..')
        ], ''), ''), chr(13) || chr(10), chr(10)) AS content
    FROM export_files
    WHERE feed IS NOT NULL
)
