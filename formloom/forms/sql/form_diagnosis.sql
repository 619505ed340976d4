WITH joined AS (
    SELECT *, exitus AND fecha_exitus - fecha_inicio_clinica < 1461 AS early_death
    FROM allocate_study_ids
    LEFT JOIN (SELECT pid, exitus, fecha_exitus FROM clean_patients) USING (pid)
    LEFT JOIN clean_clinical_history USING (pid)
    LEFT JOIN phenotype_codes USING (pid)
)
SELECT record_id, initial_code AS initial_diagnosis, fecha_diagnostico_ela AS date_diagnosis,
       CASE WHEN initial_code = 1 OR (initial_code IN (2, 3) AND early_death) THEN 1
            WHEN initial_code IN (2, 3) AND NOT early_death THEN final_code END AS final_diagnosis,
       NULL::VARCHAR AS eer_category, if(initial_code IN (1, 3), 1, NULL) AS gold_coast_crit_yn,
       if(pid IN (SELECT pid FROM clean_respiratory_visits WHERE fvc_sentado IS NOT NULL), 1, 0) AS fvc_dic,
       if(pid IN (SELECT pid FROM clean_respiratory_visits), 1, 0) AS respiratory_data,
       98 AS nfl_data, 98 AS other_liquid_biomarkers, 98 AS blood_analysis, 98 AS emg, 0 AS tms, 0 AS pet, 98 AS rm,
       if(coalesce(resultado_estudio_c9, resultado_estudio_sod1) IS NULL, 0, 1) AS genetic_data,
       if(nhc IN (SELECT nhc FROM clean_biobank_list UNION SELECT nhc_dni FROM clean_biobank_log), 1, 0) AS samples_data,
       DATE '2026-02-21' AS diagnosis_update, if(initial_code IN (1, 4) OR early_death, 2, 1) AS diagnosis_complete
FROM joined
