WITH written (output_name, nhc) AS (
    SELECT 'consents', nhc FROM clean_consents
    UNION ALL SELECT 'cohort_roster', nhc FROM clean_cohort_roster
    UNION ALL SELECT 'cognitive_screens', nhc FROM clean_cognitive_screens
    UNION ALL SELECT 'cohort_questionnaires', nhc FROM clean_cohort_questionnaires
    UNION ALL SELECT 'biobank_list', nhc FROM clean_biobank_list
    UNION ALL SELECT 'biobank_log', nhc_dni FROM clean_biobank_log
), outputs (output_name, raw_rows) AS (
    SELECT unnest(['consents', 'cohort_roster', 'cognitive_screens', 'cohort_questionnaires']), NULL
    UNION ALL SELECT 'biobank_list', count(*) FROM biobank_list
    UNION ALL SELECT 'biobank_log', count(*) FROM biobank_log
)
SELECT outputs.output_name, count(written.output_name) AS row_count, count(DISTINCT nhc) AS patient_count,
       row_count - count(nhc) AS unidentified_count, coalesce(raw_rows - row_count, 0) AS dropped_count
FROM outputs LEFT JOIN written USING (output_name)
GROUP BY outputs.output_name, raw_rows
