SELECT record_id, fecha_inicio_clinica AS date_clinical_onset, NULL::VARCHAR AS simmetry, NULL::VARCHAR AS laterality_onset,
       coalesce(als_symp_bulbar___3, 0) AS als_symp_bulbar___3, als_symp_spinal___6, als_symp_spinal___7,
       coalesce(als_symp_spinal___8, 0) AS als_symp_spinal___8, als_symp_resp___3, NULL::VARCHAR AS orpha_code,
       als_symp_other_old___1, w.height, w.weight_at_diagnosis, w.weight_reference, w.weight_reference_date,
       0 AS metabolic, 0 AS vital_signs, nullif(initial_code, 4) AS clinical_phenotype, 0 AS strength, 0 AS neuromus_data,
       if(speech_loss_date IS NULL, 0, 1) AS speech_loss, speech_loss_date,
       if(ambulation_loss_date IS NULL, 0, 1) AS ambulation_loss, ambulation_loss_date,
       if(lasting_invasive_date IS NULL, 0, 1) AS tracheostomy_ind, lasting_invasive_date AS tracheostomy_ind_date,
       niv_indicated_date, if(niv_indicated_date IS NULL, 0, 1) AS niv_indicated,
       if(niv_22h_date IS NULL, 0, 1) AS niv_22h, niv_22h_date,
       if(gast_ind_date IS NULL, 0, 1) AS gast_carrier_ind, gast_ind_date,
       if(has_total, 1, 0) AS alsfrs_data,
       if(nhc IN (SELECT nhc FROM cohort_rows WHERE hoja = 'ECAS' AND fecha IS NOT NULL), 1, 0) AS cognitive_data,
       if(has_kings, 1, 0) AS kings_data,
       if(nhc IN (SELECT nhc FROM cohort_rows WHERE hoja = 'EQ-5D-5L' AND fecha IS NOT NULL), 1, 0) AS eq_5d_5l_data,
       0 AS cgic_data, 0 AS pgic_data, DATE '2026-02-21' AS clinical_update, 2 AS clinical_data_complete
FROM allocate_study_ids
LEFT JOIN clean_clinical_history USING (pid)
LEFT JOIN phenotype_codes USING (pid)
LEFT JOIN weight_at_diagnosis w USING (pid)
LEFT JOIN disease_milestones USING (pid)
LEFT JOIN (SELECT pid, min(fecha_indicacion_vmni) AS niv_indicated_date FROM clean_respiratory_visits GROUP BY pid) USING (pid)
LEFT JOIN (SELECT pid, min(fecha_indicacion_peg) AS gast_ind_date FROM clean_nutrition_visits GROUP BY pid) USING (pid)
