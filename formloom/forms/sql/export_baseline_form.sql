SELECT record_id, 'basic_arm_1' AS event_name, * EXCLUDE (record_id)
FROM (SELECT record_id FROM released_records)
LEFT JOIN form_status USING (record_id)
LEFT JOIN form_consent USING (record_id)
LEFT JOIN form_personal_information USING (record_id)
LEFT JOIN form_demographics USING (record_id)
LEFT JOIN form_clinical_data USING (record_id)
LEFT JOIN form_diagnosis USING (record_id)
LEFT JOIN form_treatment USING (record_id)
