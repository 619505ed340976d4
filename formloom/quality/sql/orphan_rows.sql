SELECT source_name, pid, count(*) AS row_count, min(fecha_visita) AS first_visit, max(fecha_visita) AS last_visit
FROM (SELECT source_name, pid, fecha_visita FROM all_visits
      UNION ALL SELECT 'clinical', pid, fecha_visita_datos_clinicos FROM clean_clinical_history)
ANTI JOIN pacientes USING (pid)
GROUP BY ALL
