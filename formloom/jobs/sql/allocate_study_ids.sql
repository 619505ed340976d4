WITH newcomers AS (
    SELECT nhc, cip, pid, created_datetime
    FROM eligible_patients ANTI JOIN read_id_ledger USING (nhc) LEFT JOIN clean_patients USING (nhc)
    QUALIFY row_number() OVER (PARTITION BY nhc ORDER BY created_datetime NULLS LAST, pid) = 1
)
SELECT record_id, nhc, cip, pid FROM read_id_ledger
UNION ALL
SELECT '4100-' || (row_number() OVER (ORDER BY created_datetime NULLS LAST, nhc)
                   + (SELECT coalesce(max(record_number), 0) FROM read_id_ledger)),
       nhc, cip, pid
FROM newcomers
