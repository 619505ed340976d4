SELECT h.pid, fecha_diagnostico_ela, row_id AS nutrition_row_id, fecha_visita AS nutrition_date, estatura AS height,
       peso AS weight_at_diagnosis, peso_premorbido AS weight_reference, fecha_peso_premorbido AS weight_reference_date
FROM clean_clinical_history h
LEFT JOIN clean_nutrition_visits n ON n.pid = h.pid AND fecha_visita >= fecha_diagnostico_ela
QUALIFY rank() OVER (PARTITION BY h.pid ORDER BY fecha_visita) = 1
