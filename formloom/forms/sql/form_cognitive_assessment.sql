SELECT record_id, 'visits_arm_1' AS event_name, 'cognitive_assessment' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id
                          ORDER BY cohort_id NULLS LAST, fecha, row_id, behaviour_row_id)::INTEGER AS repeat_instance,
       fecha AS cognitive_date, (version_ecas <> '-')::INTEGER AS nps_cognitive_test___1,
       CASE version_ecas WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 END AS ecas_version,
       CASE idioma WHEN 'Español' THEN 24 END AS ecas_language,
       CASE modo WHEN 'Oral' THEN 1 WHEN 'Escrito' THEN 2 END AS ecas_modality,
       nombrar AS ecas_language_naming, comprension AS ecas_language_comprehension, recuerdo AS ecas_memory_immediate,
       deletreo AS ecas_language_spelling, fluidez_p AS ecas_fluency_letter_p, NULL::VARCHAR AS ecas_verbal_fluency_index,
       secuencia AS ecas_executive_reverse_digits, alternancia AS ecas_executive_alternation,
       fluidez_t AS ecas_fluency_letter_t, puntos AS ecas_visuospatial_dots, cubos AS ecas_visuospatial_cubes,
       numeros AS ecas_visuospatial_numbers, frases AS ecas_executive_sentences, social AS ecas_social_cognition,
       retencion AS ecas_memory_delayed_recall, reconocimiento AS ecas_memory_delayed_recognition,
       lenguaje AS ecas_language_total_man, fluidez AS ecas_verbal_fluency_total_man, ejecutiva AS ecas_executive_total_man,
       memoria AS ecas_memory_total_man, visuoespacial AS ecas_visuospatial_total_man, ela_e AS ecas_als_specific_man,
       ela_ne AS ecas_als_non_specific_man, total AS ecas_total_man, if(total_ec IS NULL, 0, 1) AS nps_cognitive_test___3,
       conducta_total AS ecas_beh_total_man, psicosis AS psychosis_total_man,
       if(behaviour_total IS NULL, 0, 1) AS nps_cognitive_test___99, 'ALS-FTD-Q' AS nps_cognitive_test_other,
       behaviour_total AS nps_cognitive_test_other_score, DATE '2026-02-21' AS cog_update, 2 AS cognitive_assessment_complete
FROM clean_cognitive_screens
JOIN sole_record_of_nhc USING (nhc)
JOIN (SELECT screen_row_id AS row_id, behaviour_row_id, behaviour_total FROM pair_cognitive_tests) USING (row_id)
WHERE fecha IS NOT NULL
