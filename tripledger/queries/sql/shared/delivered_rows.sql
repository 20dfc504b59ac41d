SELECT
    feed,
    file_id,
    record_no,
    cell['Identificador do processo de viagem'] AS trip_id,
    cell['Número da Proposta (PCDP)'] AS proposal_number,
    cell['Situação'] AS status,
    cell['Viagem Urgente'] AS urgent,
    cell['Código do órgão superior'] AS agency_code,
    cell['Nome do órgão superior'] AS agency_name,
    cell['Nome'] AS traveler_name,
    cell['Cargo'] AS job_title,
    cell['Período - Data de início'] AS start_date,
    cell['Período - Data de fim'] AS end_date,
    cell['Destinos'] AS destinations,
    cell['Motivo'] AS reason,
    cell['Valor diárias'] AS per_diem_amount,
    cell['Valor passagens'] AS ticket_amount,
    cell['Valor devolução'] AS refund_amount,
    cell['Valor outros gastos'] AS other_amount,
    malformed,
    cell['Destino - Cidade'] AS destination,
    cell['Destino - UF'] AS destination_state,
    cell['Meio de transporte'] AS transport_mode,
    cell['Tipo de pagamento'] AS payment_type,
    cell['Valor'] AS amount,
    cell['Valor da passagem'] AS usual_fare,
    coalesce(usual_fare, amount) AS fare
FROM (
    SELECT feed, file_id, record_no, malformed, map_from_entries(list((header_name, cell))) AS cell
    FROM file_cells WHERE counts GROUP BY ALL
)
