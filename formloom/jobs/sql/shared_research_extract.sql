WITH released AS (
    SELECT r.record_id, pid, fecha_diagnostico_ela, coalesce(code_value, 98) AS sex,
           (year(fecha_nacimiento) // 10 * 10)::INTEGER AS birth_decade, nullif(provincia_nacimiento, '') AS province
    FROM (SELECT * FROM allocate_study_ids QUALIFY count(*) OVER (PARTITION BY pid) = 1) r
    JOIN clean_patients USING (pid)
    JOIN clean_clinical_history USING (pid)
    LEFT JOIN code_lists ON list_name = 'sex' AND label_text = sexo
    WHERE fecha_diagnostico_ela IS NOT NULL
      AND pid IN (SELECT pid FROM patient_timeline)
      AND r.record_id NOT IN (SELECT label_text FROM code_lists WHERE list_name = 'withheld')
      AND r.nhc IN (SELECT nhc FROM clean_consents WHERE fecha_ci IS NOT NULL AND comparte_con_grupos
                    EXCEPT SELECT nhc FROM clean_consents WHERE fecha_retirada_ci IS NOT NULL)
), coarser AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY sex, birth_decade, province) < 5, NULL, province) AS province)
    FROM released
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sex, birth_decade, province) < 5 AS rare FROM coarser
)
SELECT record_id, step_no, source_name, (fecha_visita - fecha_diagnostico_ela)::INTEGER AS study_day,
       if(rare, NULL, sex) AS sex, if(rare, NULL, birth_decade) AS birth_decade, if(rare, NULL, province) AS province,
       last_total, last_fvc, last_weight
FROM counted JOIN patient_timeline USING (pid)
