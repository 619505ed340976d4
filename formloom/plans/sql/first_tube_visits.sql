SELECT pid, row_id, fecha_visita, fecha_colocacion_peg
FROM clean_nutrition_visits
WHERE portador_peg AND pid IS NOT NULL AND fecha_visita IS NOT NULL
QUALIFY rank() OVER (PARTITION BY pid ORDER BY fecha_visita) = 1
