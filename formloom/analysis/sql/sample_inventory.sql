SELECT sample_type, initial_code, count(*) AS sample_count, count(DISTINCT record_id) AS donor_count,
       min(sample_collection_date) AS first_collected, max(sample_collection_date) AS last_collected,
       count(*) FILTER (shareable) AS shareable_count
FROM form_samples
JOIN (SELECT *, EXISTS (FROM clean_consents WHERE nhc = r.nhc AND fecha_ci IS NOT NULL AND comparte_con_grupos)
                AND NOT EXISTS (FROM clean_consents WHERE nhc = r.nhc AND fecha_retirada_ci IS NOT NULL) AS shareable
      FROM allocate_study_ids r) USING (record_id)
LEFT JOIN phenotype_codes USING (pid)
GROUP BY sample_type, initial_code
