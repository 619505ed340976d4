SELECT *
FROM (SELECT nhc, count(*) AS patient_rows FROM clean_patients GROUP BY nhc)
FULL JOIN (SELECT nhc, count(*) AS consent_rows FROM clean_consents GROUP BY nhc) USING (nhc)
FULL JOIN (SELECT nhc, count(*) AS cohort_rows FROM cohort_rows GROUP BY nhc) USING (nhc)
FULL JOIN (SELECT nhc, count(*) AS list_rows FROM clean_biobank_list GROUP BY nhc) USING (nhc)
FULL JOIN (SELECT nhc_dni AS nhc, count(*) AS log_rows FROM clean_biobank_log GROUP BY nhc) USING (nhc)
FULL JOIN (SELECT nhc, count(*) AS ledger_rows FROM read_id_ledger GROUP BY nhc) USING (nhc)
WHERE nhc IS NOT NULL
