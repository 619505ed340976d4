WITH signed AS (
    SELECT DISTINCT nhc FROM clean_consents WHERE nhc IS NOT NULL AND fecha_ci IS NOT NULL
), died AS (
    SELECT DISTINCT nhc FROM clean_patients SEMI JOIN patients_in_scope USING (pid)
    WHERE nhc IS NOT NULL AND (exitus OR fecha_exitus IS NOT NULL)
)
SELECT coalesce(signed.nhc, died.nhc) AS nhc, signed.nhc IS NOT NULL AS consented, died.nhc IS NOT NULL AS deceased
FROM signed FULL JOIN died ON signed.nhc = died.nhc
