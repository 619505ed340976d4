WITH text_columns (target_table, target_column) AS (
    SELECT 'pacientes', column_name FROM (DESCRIBE SELECT * EXCLUDE (pid) FROM pacientes)
    UNION ALL SELECT 'datos_clinicos', column_name FROM (DESCRIBE SELECT * EXCLUDE (pid) FROM datos_clinicos)
    UNION ALL SELECT 'fun_res', column_name FROM (DESCRIBE SELECT * EXCLUDE (id, row_id) FROM fun_res)
)
SELECT row_id, target_table, target_key, target_column,
       CASE WHEN target_table NOT IN ('pacientes', 'datos_clinicos', 'fun_res') THEN 'unknown_table'
            WHEN text_columns.target_column IS NULL THEN 'bad_column'
            WHEN correction_id IS NULL THEN 'unknown_key'
            WHEN correction_id > row_id THEN 'superseded'
            WHEN stored_value IS NOT DISTINCT FROM old_value THEN 'unchanged'
            ELSE 'applied' END AS outcome,
       correction_id AS winner_id
FROM corrections
LEFT JOIN text_columns USING (target_table, target_column)
LEFT JOIN correctable_cells USING (target_table, target_key, target_column)
