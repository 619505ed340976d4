SELECT record_id, coalesce(riluzol::INTEGER, 98) AS treatment_dic, 98 AS other_treatment_dic, 98 AS clinical_trials_dic,
       if(pid IN (SELECT pid FROM clean_respiratory_visits WHERE portador_vmni), 1, 0) AS niv_dic, 98 AS cough,
       if(first_invasive_date IS NULL, 0, 1) AS tracheostomy, first_invasive_date AS tracheostomy_date,
       if(fecha_colocacion_peg IS NULL, 0, 1) AS gast_carrier_dic,
       if(fecha_colocacion_peg IS NULL, NULL, 0) AS gast_carrier_type, fecha_colocacion_peg AS gast_date,
       CASE WHEN pid IN (SELECT pid FROM clean_nutrition_visits
                         WHERE suplementacion_nutricional_oral OR suplementacion_nutricional_entera) THEN 1
            WHEN pid IN (SELECT pid FROM clean_nutrition_visits) THEN 0 ELSE 98 END AS nut_sup,
       DATE '2026-02-21' AS trmt_update, 2 AS treatment_complete
FROM allocate_study_ids
LEFT JOIN clean_clinical_history USING (pid)
LEFT JOIN disease_milestones USING (pid)
LEFT JOIN first_tube_visits USING (pid)
