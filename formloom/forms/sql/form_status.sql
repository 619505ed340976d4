SELECT record_id, fecha_ci AS ci_date_entry,
       CASE WHEN exitus OR fecha_exitus IS NOT NULL THEN 0 WHEN fecha_perdida_seguimiento IS NOT NULL THEN 2
            WHEN fecha_retirada_ci IS NOT NULL THEN 3 ELSE 1 END AS status,
       fecha_nacimiento AS dob, fecha_perdida_seguimiento AS lost_date, fecha_retirada_ci AS ci_optedout_date,
       fecha_exitus AS death_date, NULL::VARCHAR AS status_related_exitus, if(exitus, 98, NULL) AS death_place,
       DATE '2026-02-21' AS status_update, if(subestudio IS NULL, 0, 1) AS substudy, if(NOT exitus, 2, 1) AS status_complete
FROM allocate_study_ids LEFT JOIN clean_consents USING (nhc) LEFT JOIN clean_patients USING (nhc)
