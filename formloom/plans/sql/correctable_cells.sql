-- Every cell that may be corrected, before and after.
WITH cells AS (
    SELECT 'pacientes' AS target_table, pid AS target_key, target_column, old_value
    FROM pacientes UNPIVOT INCLUDE NULLS (old_value FOR target_column IN (COLUMNS(* EXCLUDE (pid))))
    UNION ALL
    SELECT 'datos_clinicos', pid, target_column, old_value
    FROM datos_clinicos UNPIVOT INCLUDE NULLS (old_value FOR target_column IN (COLUMNS(* EXCLUDE (pid))))
    UNION ALL
    SELECT 'fun_res', id, target_column, old_value
    FROM fun_res UNPIVOT INCLUDE NULLS (old_value FOR target_column IN (COLUMNS(* EXCLUDE (id, row_id))))
)
SELECT target_table, target_key, target_column, correction_id, old_value,
       CASE WHEN correction_id IS NULL THEN old_value ELSE stored_value END AS stored_value
FROM cells LEFT JOIN correction_winners USING (target_table, target_key, target_column)
