WITH withdrawn AS (
    SELECT nhc, max(fecha_retirada_ci) FILTER (fecha_retirada_ci <= DATE '2026-02-21') AS withdrawn_on
    FROM clean_consents GROUP BY nhc
    HAVING withdrawn_on >= coalesce(max(fecha_ci) FILTER (fecha_ci <= DATE '2026-02-21'), withdrawn_on)
), people AS (
    SELECT pid, nhc, person_pid FROM clean_patients JOIN link_patient_identities USING (pid)
), registrations AS (
    SELECT pid, nhc FROM people WHERE person_pid IN (SELECT person_pid FROM people JOIN withdrawn USING (nhc))
), erased (person) AS (
    SELECT 'pid ' || pid FROM registrations
    UNION SELECT 'nhc ' || nhc FROM registrations
    UNION SELECT 'nhc ' || nhc FROM withdrawn
), stored (output_name, person) AS (
    SELECT 'patients', 'pid ' || pid FROM clean_patients
    UNION ALL SELECT 'clinical', 'pid ' || pid FROM clean_clinical_history
    UNION ALL SELECT 'scale', 'pid ' || pid FROM clean_scale_visits
    UNION ALL SELECT 'respiratory', 'pid ' || pid FROM clean_respiratory_visits
    UNION ALL SELECT 'nutrition', 'pid ' || pid FROM clean_nutrition_visits
    UNION ALL SELECT 'visits', 'pid ' || pid FROM visit_calendar
    UNION ALL SELECT 'follow_up', 'pid ' || pid FROM last_follow_up
    UNION ALL SELECT 'consents', 'nhc ' || nhc FROM clean_consents
    UNION ALL SELECT 'cohort_roster', 'nhc ' || nhc FROM clean_cohort_roster
    UNION ALL SELECT 'cognitive_screens', 'nhc ' || nhc FROM clean_cognitive_screens
    UNION ALL SELECT 'cohort_questionnaires', 'nhc ' || nhc FROM clean_cohort_questionnaires
    UNION ALL SELECT 'biobank_list', 'nhc ' || nhc FROM clean_biobank_list
    UNION ALL SELECT 'biobank_log', 'nhc ' || nhc_dni FROM clean_biobank_log
), judged AS (
    SELECT output_name, stored.person, erased.person IS NOT NULL AS goes FROM stored LEFT JOIN erased USING (person)
)
SELECT output_name, count(*) FILTER (goes) AS erased_count, count(*) FILTER (NOT goes) AS row_count,
       count(DISTINCT person) FILTER (NOT goes) AS patient_count
FROM unnest(['patients', 'clinical', 'scale', 'respiratory', 'nutrition', 'visits', 'follow_up', 'consents',
             'cohort_roster', 'cognitive_screens', 'cohort_questionnaires', 'biobank_list', 'biobank_log'])
     outputs (output_name)
LEFT JOIN judged USING (output_name)
GROUP BY output_name
