WITH joined AS (
    SELECT *, NULL::VARCHAR AS blank, (visita_inclusion IS NOT NULL)::INTEGER AS in_cohort
    FROM allocate_study_ids r
    LEFT JOIN (SELECT * EXCLUDE (nhc, cip) FROM clean_patients) USING (pid)
    LEFT JOIN clean_clinical_history USING (pid)
    LEFT JOIN (SELECT nhc, visita_inclusion FROM clean_cohort_roster) USING (nhc)
    LEFT JOIN (SELECT nhc, escolaridad FROM clean_cognitive_screens) USING (nhc)
), coded AS (
    SELECT *,
           (SELECT code_value FROM code_lists WHERE list_name = 'sex' AND label_text = sexo) AS sex_code,
           (SELECT code_value FROM code_lists WHERE list_name = 'smoking' AND label_text = fumador) AS smoke,
           (SELECT code_value FROM code_lists WHERE list_name = 'education' AND label_text = estudios) AS education,
           (SELECT code_value FROM code_lists
            WHERE list_name = 'employment' AND label_text = situacion_laboral_actual) AS employ_current
    FROM joined
)
SELECT record_id, historia_familiar_motoneurona::INTEGER AS family_history_dic,
       2 - family_history_dic AS als_fam_hist_type, 98 AS adopted,
       blank AS father_alive, blank AS father_death_cause, blank AS father_death_age,
       blank AS mother_alive, blank AS mother_death_cause, blank AS mother_death_age,
       0 AS fam_tree, in_cohort AS adv_fam, coalesce(sex_code, 98) AS sex,
       if(regexp_full_match(codigo_postal, '[0-9]+'), codigo_postal, NULL) AS cp_current,
       blank AS res_type_current, blank AS cp_life, blank AS res_type_life, blank AS country_origin,
       provincia_nacimiento AS province_origin, blank AS ethnicity, blank AS ethnicity_2_yn, blank AS ethnicity_2,
       98 AS consanguinity, blank AS consanguinity_type, blank AS dominance, smoke,
       blank AS start_smoke_age, blank AS cigar_smoked, blank AS end_smoke_age, blank AS alcohol, blank AS alcohol_freq,
       blank AS alcohol_units, blank AS start_alcohol_age, blank AS end_alcohol_age,
       0 AS adv_risk, in_cohort AS adv_med_history, blank AS marital, blank AS convivence_status,
       CASE WHEN escolaridad IS NULL THEN education
            ELSE [0, 1, 3, 5, 6, 7, 8][1 + len([bound FOR bound IN [6, 10, 13, 15, 17, 19] IF bound <= escolaridad])]
       END AS educ_level,
       blank AS educ_old, escolaridad AS educ_years, blank AS employ_premorbid, blank AS net_income_bef_onset,
       blank AS income_periods, employ_current, blank AS employ_current_other,
       (employ_current = 7)::INTEGER AS incapacity, 98 AS incapacity_type, blank AS perm_incapacity_date,
       incapacity AS disability, blank AS disability_perc, 98 AS dependency, 98 AS dependency_grade, 0 AS previous_jobs,
       DATE '2026-02-21' AS demo_update,
       if(in_cohort = 1 OR situacion_laboral_actual_otra <> '' OR family_history_dic = 1, 1, 2) AS demographics_complete
FROM coded
