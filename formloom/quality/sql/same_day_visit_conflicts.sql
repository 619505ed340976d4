SELECT pid, fecha_visita, count(*) AS entry_count,
       count(DISTINCT [lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido, cama, caminar,
                       subir_escaleras, disnea, ortopnea, insuficiencia_respiratoria, kings, total]) AS variant_count,
       min(total) AS min_total, max(total) AS max_total, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM clean_scale_visits
WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL
GROUP BY pid, fecha_visita
HAVING count(*) > 1
