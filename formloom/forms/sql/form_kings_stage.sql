SELECT record_id, 'visits_arm_1' AS event_name, 'kings_scale' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY fecha_visita, row_id)::INTEGER AS repeat_instance,
       fecha_visita AS kings_date, kings AS kings_total, DATE '2026-02-21' AS kings_update, 2 AS kings_scale_complete
FROM clean_scale_visits JOIN sole_record_of_pid USING (pid)
WHERE fecha_visita IS NOT NULL AND kings IS NOT NULL
