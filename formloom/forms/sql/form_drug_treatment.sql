SELECT record_id, 'visits_arm_1' AS event_name, 'als_treatment_data' AS repeat_instrument, 1 AS repeat_instance,
       1 AS treat_type, fecha_inicio_riluzol AS med_start_date, 1 AS treat_status, 2 AS als_treatment_data_complete,
       DATE '2026-02-21' AS medication_update
FROM released_records JOIN clean_clinical_history USING (pid)
WHERE riluzol
