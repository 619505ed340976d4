WITH codes (section_name, record_id, code) AS (
    SELECT 'status', record_id, status_complete FROM form_status
    UNION ALL SELECT 'demographics', record_id, demographics_complete FROM form_demographics
    UNION ALL SELECT 'diagnosis', record_id, diagnosis_complete FROM form_diagnosis
)
SELECT section_name, try_cast(regexp_extract(record_id, '^([0-9]{1,18})-[0-9]{1,18}$', 1) AS BIGINT) AS site_id,
       count(DISTINCT record_id) AS record_count, count(DISTINCT record_id) FILTER (code = 1) AS unverified_count,
       record_count - unverified_count AS complete_count
FROM codes SEMI JOIN released_records USING (record_id)
GROUP BY section_name, site_id
