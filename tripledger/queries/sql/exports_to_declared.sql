WITH written AS (
    SELECT
        * EXCLUDE (cell),
        cell['Ordem do trecho'] AS sequence_cell,
        cell['Origem - Data'] AS left_on,
        cell['Destino - Data'] AS stayed_until,
        cell['Origem - Cidade'] AS origin,
        cell['Origem - UF'] AS origin_state,
        cell['Origem - País'] AS origin_country,
        cell['Destino - País'] AS destination_country,
        cell['Quantidade de diárias'] AS per_diems,
        cell['Órgão pagador'] AS paying_agency,
        cell['Unidade pagadora'] AS paying_unit,
        cell['Taxa de serviço'] AS fee,
        cell['Data de emissão'] AS issued_on
    FROM delivered_rows JOIN (
        SELECT file_id, record_no, map_from_entries(list((header_name, cell))) AS cell
        FROM file_cells WHERE counts GROUP BY ALL
    ) USING (file_id, record_no)
    WHERE feed <> 'trips'
)
SELECT
    feed,
    row_number() OVER (PARTITION BY feed ORDER BY file_id, record_no) AS surrogate_id,
    file_id,
    record_no,
    trip_key,
    CASE WHEN feed = 'legs' THEN try_cast(@whole(sequence_cell) AS INT) END AS leg_sequence,
    CASE WHEN feed = 'legs' THEN @date(left_on) END AS origin_date,
    CASE WHEN feed = 'tickets' THEN origin_country END AS origin_country,
    CASE WHEN feed <> 'payments' THEN origin_state END AS origin_state,
    CASE WHEN feed <> 'payments' THEN origin END AS origin,
    CASE WHEN feed = 'legs' THEN @date(stayed_until) END AS destination_date,
    CASE WHEN feed = 'tickets' THEN destination_country END AS destination_country,
    CASE WHEN feed <> 'payments' THEN destination_state END AS destination_state,
    CASE WHEN feed <> 'payments' THEN destination END AS destination,
    CASE WHEN feed <> 'payments' THEN transport_mode END AS transport_mode,
    CASE WHEN feed = 'legs' THEN @signed(per_diems) END AS per_diem_count,
    CASE WHEN feed = 'payments' THEN proposal_number END AS proposal_number,
    CASE WHEN feed = 'payments' THEN paying_agency END AS paying_agency,
    CASE WHEN feed = 'payments' THEN paying_unit END AS paying_unit,
    CASE WHEN feed = 'payments' THEN payment_type END AS payment_type,
    CASE WHEN feed = 'payments' THEN @signed(amount) END AS amount,
    CASE WHEN feed = 'tickets' THEN @signed(fare) END AS fare,
    CASE WHEN feed = 'tickets' THEN @signed(fee) END AS service_fee,
    CASE WHEN feed = 'tickets' THEN @date(issued_on) END AS issue_date
FROM (@keyed(written))
