SELECT record_id, 'visits_arm_1' AS event_name, 'alsfrs' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY fecha_visita NULLS LAST, row_id)::INTEGER AS repeat_instance,
       fecha_visita AS alsfrs_date, total AS alsfrs_total_man, mitos AS mitos_staging_man,
       if(fecha_colocacion_peg <= fecha_visita, 1, 0) AS alsfrs_gast_use,
       lenguaje AS alsfrs_language, salivacion AS alsfrs_salivation, deglucion AS alsfrs_deglution,
       escritura AS alsfrs_writing, if(alsfrs_gast_use = 1, NULL, cortar_sin_peg) AS alsfrs_cutting_nopeg,
       if(alsfrs_gast_use = 1, cortar_con_peg, NULL) AS alsfrs_cutting_peg, vestido AS alsfrs_clothing, cama AS alsfrs_bed,
       caminar AS alsfrs_walking, subir_escaleras AS alsfrs_stairs, disnea AS alsfrs_dyspnea, ortopnea AS alsfrs_orthopnea,
       insuficiencia_respiratoria AS alsfrs_resp_failure, DATE '2026-02-21' AS alsfrs_update, 2 AS alsfrs_complete
FROM clean_scale_visits
JOIN sole_record_of_pid USING (pid)
JOIN (SELECT row_id, fecha_colocacion_peg FROM nutrition_before_visit) USING (row_id)
WHERE coalesce(lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido, cama, caminar,
               subir_escaleras, disnea, ortopnea, insuficiencia_respiratoria, total) IS NOT NULL
