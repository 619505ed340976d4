SELECT record_id, 'visits_arm_1' AS event_name, 'eq_5d_5l' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY sheet_position)::INTEGER AS repeat_instance,
       fecha AS eq_5d_5l_date, movilidad AS mobility, autocuidado AS selfcare, actividades AS usual_act,
       dolor_malestar AS pain, ansiedad_depresion AS anxiety, eva AS health_status,
       DATE '2026-02-21' AS hrqol_update, 2 AS eq_5d_5l_complete
FROM clean_cohort_questionnaires JOIN sole_record_of_nhc USING (nhc)
WHERE hoja = 'EQ-5D-5L'
