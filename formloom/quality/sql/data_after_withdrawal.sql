WITH dated (source_name, nhc, day) AS (
    SELECT source_name, nhc, fecha_visita FROM all_visits JOIN clean_patients USING (pid)
    UNION ALL SELECT 'cohort', nhc, fecha FROM cohort_rows
    UNION ALL SELECT 'sample', nhc, coalesce(fecha_muestra, fecha_donacion_recepcion, fecha_de_entrada)
              FROM clean_biobank_list
    UNION ALL SELECT 'sample', nhc_dni, data_obtencio FROM clean_biobank_log
), withdrawals AS (
    SELECT nhc, max(fecha_retirada_ci) AS withdrawn_on FROM clean_consents GROUP BY nhc
)
SELECT nhc, source_name, withdrawn_on, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM dated JOIN withdrawals w USING (nhc)
WHERE day > withdrawn_on
  AND NOT EXISTS (SELECT 1 FROM clean_consents c WHERE c.nhc = w.nhc AND c.fecha_ci > w.withdrawn_on)
GROUP BY ALL
