WITH earliest AS (
    SELECT nhc, pid AS suggested_pid FROM clean_patients
    QUALIFY row_number() OVER (PARTITION BY nhc ORDER BY created_datetime NULLS LAST, pid) = 1
)
SELECT r.record_id, r.nhc, r.pid,
       CASE WHEN r.pid IS NULL THEN 'unlinked'
            WHEN p.pid IS NULL THEN 'unknown_patient'
            WHEN r.nhc != p.nhc THEN 'other_number'
            WHEN r.cip != @text(p.cip) THEN 'other_card' END AS finding,
       suggested_pid
FROM read_id_ledger r LEFT JOIN clean_patients p ON p.pid = r.pid LEFT JOIN earliest e ON e.nhc = r.nhc
WHERE finding IS NOT NULL
