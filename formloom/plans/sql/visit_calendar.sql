SELECT DISTINCT pid, fecha_visita FROM all_visits WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL
