SELECT pid, count(total) > 0 AS has_total, count(kings) > 0 AS has_kings,
       min(fecha_visita) FILTER (lenguaje = 0) AS speech_loss_date,
       min(fecha_visita) FILTER (caminar <= 1) AS ambulation_loss_date,
       min(fecha_visita) FILTER (insuficiencia_respiratoria <= 1) AS niv_22h_date,
       min(fecha_visita) FILTER (insuficiencia_respiratoria = 0) AS first_invasive_date,
       min(fecha_visita) FILTER (insuficiencia_respiratoria = 0 AND last_state = 0) AS lasting_invasive_date
FROM clean_scale_visits LEFT JOIN last_breathing_state USING (pid)
WHERE pid IS NOT NULL
GROUP BY pid
