WITH answers AS (
    SELECT row_id, hoja, nhc, cohort_id, fecha, total FROM cohort_rows WHERE hoja = 'ALS-FTD-Q'
    UNION ALL BY NAME
    SELECT row_id, hoja, nhc, cohort_id, fecha, movilidad, autocuidado, actividades, dolor_malestar, ansiedad_depresion, eva
    FROM cohort_rows WHERE hoja = 'EQ-5D-5L'
)
SELECT row_id, hoja,
       row_number() OVER (PARTITION BY hoja ORDER BY cohort_id NULLS LAST, fecha NULLS LAST, row_id) AS sheet_position,
       * EXCLUDE (row_id, hoja)
FROM answers
