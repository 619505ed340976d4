WITH phenotypes (label, free_text) AS (
    SELECT fenotipo_al_diagnostico, fenotipo_al_diagnostico_otro FROM clean_clinical_history
    UNION ALL SELECT fenotipo_al_exitus, fenotipo_al_exitus_otro FROM clean_clinical_history
), used (list_name, label_text) AS (
    SELECT unnest(['sex', 'education', 'employment']), unnest([sexo, estudios, situacion_laboral_actual]) FROM clean_patients
    UNION ALL SELECT 'smoking', fumador FROM clean_clinical_history
    UNION ALL SELECT 'phenotype', label FROM phenotypes WHERE label <> 'Otro'
    UNION ALL SELECT 'phenotype_other', upper(free_text) FROM phenotypes WHERE label = 'Otro'
    UNION ALL SELECT 'list_sample', tipo_muestra FROM clean_biobank_list
    UNION ALL SELECT 'log_sample', tipus_de_mostra FROM clean_biobank_log
)
SELECT list_name, label_text, count(*) AS cell_count
FROM used ANTI JOIN code_lists USING (list_name, label_text)
WHERE label_text <> ''
GROUP BY ALL
