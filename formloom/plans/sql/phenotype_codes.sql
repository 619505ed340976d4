SELECT pid,
       CASE WHEN fenotipo_al_diagnostico = 'Otro'
            THEN (SELECT code_value FROM code_lists
                  WHERE list_name = 'phenotype_other' AND label_text = upper(fenotipo_al_diagnostico_otro))
            ELSE (SELECT code_value FROM code_lists
                  WHERE list_name = 'phenotype' AND label_text = fenotipo_al_diagnostico) END AS initial_code,
       CASE WHEN fenotipo_al_exitus = 'Otro'
            THEN (SELECT code_value FROM code_lists
                  WHERE list_name = 'phenotype_other' AND label_text = upper(fenotipo_al_exitus_otro))
            ELSE (SELECT code_value FROM code_lists
                  WHERE list_name = 'phenotype' AND label_text = fenotipo_al_exitus) END AS final_code,
       (fenotipo_al_diagnostico IN ('ELA Bulbar', 'Parálisis bulbar progresiva') IS TRUE)::INTEGER AS als_symp_bulbar___3,
       (fenotipo_al_diagnostico = 'Flail arm')::INTEGER AS als_symp_spinal___6,
       (fenotipo_al_diagnostico = 'Flail leg')::INTEGER AS als_symp_spinal___7,
       (fenotipo_al_diagnostico IN ('ELA Espinal', 'Monomiélica', 'Hemipléjica (Mills)', 'Pseudopolineurítica')
           IS TRUE)::INTEGER AS als_symp_spinal___8,
       (fenotipo_al_diagnostico = 'ELA Respiratoria')::INTEGER AS als_symp_resp___3,
       (fenotipo_al_diagnostico = 'Otro')::INTEGER AS als_symp_other_old___1
FROM clean_clinical_history
