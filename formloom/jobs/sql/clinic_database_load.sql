WITH written (output_name, pid, main_date) AS (
    SELECT 'patients', pid, fecha_nacimiento FROM clean_patients
    UNION ALL SELECT 'clinical', pid, fecha_diagnostico_ela FROM clean_clinical_history
    UNION ALL SELECT source_name, pid, fecha_visita FROM all_visits
    UNION ALL SELECT 'visits', pid, fecha_visita FROM visit_calendar
    UNION ALL SELECT 'follow_up', pid, fecha_ultima_visita FROM last_follow_up
)
SELECT outputs.output_name, count(written.output_name) AS row_count, count(DISTINCT pid) AS patient_count,
       min(main_date) AS first_date, max(main_date) AS last_date, row_count - count(main_date) AS undated_count
FROM unnest(['patients', 'clinical', 'scale', 'respiratory', 'nutrition', 'visits', 'follow_up']) outputs (output_name)
LEFT JOIN written USING (output_name)
GROUP BY outputs.output_name
