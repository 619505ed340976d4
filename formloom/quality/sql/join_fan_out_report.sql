WITH matches AS (
    SELECT record_id,
           (SELECT count(*) FROM clean_consents WHERE nhc = r.nhc) AS consent_rows,
           (SELECT count(*) FROM clean_patients WHERE nhc = r.nhc) AS patient_rows,
           (SELECT count(*) FROM clean_cohort_roster WHERE nhc = r.nhc) AS roster_rows,
           (SELECT count(*) FROM clean_cognitive_screens WHERE nhc = r.nhc) AS screen_rows,
           (SELECT count(nutrition_row_id) FROM weight_at_diagnosis WHERE pid = r.pid) AS weight_ties,
           (SELECT count(*) FROM first_tube_visits WHERE pid = r.pid) AS tube_ties
    FROM allocate_study_ids r
)
SELECT * FROM matches WHERE greatest(consent_rows, patient_rows, roster_rows, screen_rows, weight_ties, tube_ties) > 1
