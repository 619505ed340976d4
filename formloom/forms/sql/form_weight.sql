SELECT record_id, 'visits_arm_1' AS event_name, 'weight_and_bmi' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY fecha_visita, row_id)::INTEGER AS repeat_instance,
       fecha_visita AS weight_current_date, peso AS weight_current,
       DATE '2026-02-21' AS bmi_update, 2 AS weight_and_bmi_complete
FROM clean_nutrition_visits JOIN sole_record_of_pid USING (pid)
WHERE fecha_visita IS NOT NULL AND peso IS NOT NULL
