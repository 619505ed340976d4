WITH source_keys (source_name, key_name, key_text) AS (
    SELECT source_name, 'pid', pid FROM all_visits
    UNION ALL SELECT 'cohort', 'nhc', nhc::VARCHAR FROM cohort_rows
    UNION ALL SELECT 'sample_list', 'nhc', nhc::VARCHAR FROM clean_biobank_list
    UNION ALL SELECT 'sample_log', 'nhc', nhc_dni::VARCHAR FROM clean_biobank_log
), record_keys AS (
    SELECT key_name, key_text, count(*) AS record_count
    FROM (SELECT unnest(['pid', 'nhc']) AS key_name, unnest([pid, nhc::VARCHAR]) AS key_text FROM allocate_study_ids)
    GROUP BY ALL
)
SELECT source_name, key_text, record_count, count(*) AS source_rows
FROM source_keys JOIN record_keys USING (key_name, key_text)
WHERE record_count > 1
GROUP BY ALL
