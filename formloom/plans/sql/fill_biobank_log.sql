WITH unmerged AS (
    SELECT row_id, file_name,
           last_value(COLUMNS(* EXCLUDE (row_id, file_name, codi_mostra, volum_ml, ubicacio_14, x15, x16, observacions))
                      IGNORE NULLS) OVER above,
           last_value(ubicacio_14 IGNORE NULLS) OVER above AS ubicacio_1, x15 AS ubicacio_2, x16 AS ubicacio_3,
           codi_mostra, volum_ml AS volum_ul, observacions
    FROM trimmed_log
    WINDOW above AS (PARTITION BY file_name ORDER BY row_id)
), noted AS (
    SELECT * REPLACE (last_value(observacions IGNORE NULLS)
                      OVER (PARTITION BY file_name, codi_biobanc, muestra ORDER BY row_id) AS observacions)
    FROM unmerged
    WHERE codi_mostra IS NOT NULL
)
SELECT * FROM noted WHERE estat_mostra <> 'NO ARRIBA'
