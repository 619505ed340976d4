SELECT coalesce(s.nhc, b.nhc) AS nhc, coalesce(s.cohort_id, b.cohort_id) AS cohort_id,
       coalesce(s.fecha, b.fecha) AS fecha,
       s.row_id AS screen_row_id, s.total AS screen_total, b.row_id AS behaviour_row_id, b.total AS behaviour_total
FROM (SELECT * FROM cohort_rows WHERE hoja = 'ECAS') s
FULL JOIN (SELECT * FROM cohort_rows WHERE hoja = 'ALS-FTD-Q') b
    ON s.nhc IS NOT DISTINCT FROM b.nhc AND s.cohort_id IS NOT DISTINCT FROM b.cohort_id
    AND s.fecha IS NOT DISTINCT FROM b.fecha
