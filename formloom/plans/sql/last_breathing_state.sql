SELECT pid, fecha_visita AS state_date, insuficiencia_respiratoria AS last_state
FROM clean_scale_visits
WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL AND insuficiencia_respiratoria IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY fecha_visita DESC, row_id DESC) = 1
