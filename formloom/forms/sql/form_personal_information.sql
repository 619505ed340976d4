SELECT record_id, email AS pat_mail, r.cip AS nhc, NULL::VARCHAR AS pat_referred, NULL::VARCHAR AS hosp_refer_reason,
       NULL::VARCHAR AS pat_derived, NULL::VARCHAR AS hosp_deriv_reason, NULL::VARCHAR AS pat_ref_hosp_follow,
       DATE '2026-02-21' AS personal_update, 2 AS personal_information_complete
FROM allocate_study_ids r LEFT JOIN clean_consents USING (nhc) LEFT JOIN clean_patients USING (nhc)
