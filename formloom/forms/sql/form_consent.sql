SELECT record_id, 1 AS ci, 1 AS ci_type, fecha_ci AS ci_date, 6 AS ci_version, 1 AS ci_options___1,
       comparte_con_grupos::INTEGER AS ci_options___2, comparte_con_registros::INTEGER AS ci_options___3,
       consiente_relacionados::INTEGER AS ci_options___4,
       (email IS NULL AND NOT consiente_contacto)::INTEGER AS ci_opt_pers_data___0,
       (email IS NOT NULL AND NOT consiente_contacto)::INTEGER AS ci_opt_pers_data___1,
       (email IS NOT NULL AND consiente_contacto)::INTEGER AS ci_opt_pers_data___2,
       (NOT interesado_ensayos)::INTEGER AS ci_options_assays___0, interesado_ensayos::INTEGER AS ci_options_assays___1,
       fecha_retirada_ci AS ci_date_remove, DATE '2026-02-21' AS ci_update, 2 AS consent_complete
FROM allocate_study_ids JOIN clean_consents USING (nhc)
WHERE fecha_ci IS NOT NULL
