SELECT row_id,
       last_value(COLUMNS(* EXCLUDE (row_id, file_name, codi_mostra, volum_ml, ubicacio_14, x15, x16, observacions))
                  IGNORE NULLS) OVER above,
       last_value(ubicacio_14 IGNORE NULLS) OVER above AS ubicacio_14
FROM trimmed_log
WINDOW above AS (ORDER BY row_id)
