WITH rules AS (
    SELECT pid,
           unnest(['onset_before_birth', 'diagnosis_before_onset', 'death_before_diagnosis', 'visit_before_onset',
                   'death_before_visit']) AS rule_name,
           unnest([fecha_inicio_clinica, fecha_diagnostico_ela, fecha_exitus, earliest, fecha_exitus]) AS date_found,
           unnest([fecha_nacimiento, fecha_inicio_clinica, fecha_diagnostico_ela, fecha_inicio_clinica, latest]) AS date_limit
    FROM clean_patients
    LEFT JOIN clean_clinical_history USING (pid)
    LEFT JOIN (SELECT pid, min(fecha_visita) AS earliest, max(fecha_visita) AS latest FROM visit_calendar GROUP BY pid)
        USING (pid)
)
SELECT *, (date_limit - date_found)::INTEGER AS days_off FROM rules WHERE date_found < date_limit
