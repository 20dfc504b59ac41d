SELECT '$1' AS feed, row_id, column_name, cell
FROM raw_$1 UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_id, loaded_at)))
)
