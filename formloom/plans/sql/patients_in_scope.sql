-- The patients whose phenotype doesn't rule them out of the study.
SELECT pid FROM clean_clinical_history WHERE fenotipo_al_diagnostico <> 'Otro'
UNION
SELECT pid FROM clean_clinical_history
WHERE NOT regexp_matches(fenotipo_al_diagnostico_otro,
                         'AME|ATAXIA|ATROFIA MUSCULAR ESPINAL|FEWDON|KENNEDY|MG|NO ELA|PARAPARESIA|POSTPOLIO')
