WITH ends AS (
    SELECT initial_code, fecha_exitus IS NOT NULL AS died,
           floor((coalesce(fecha_exitus, fecha_ultima_visita) - fecha_inicio_clinica) / 30.4375)::INTEGER AS month_no
    FROM clean_patients
    JOIN clean_clinical_history USING (pid) JOIN phenotype_codes USING (pid) LEFT JOIN last_follow_up USING (pid)
    WHERE month_no >= 0
), months AS (
    SELECT initial_code, month_no,
           (SELECT count(*) FROM ends later
            WHERE later.initial_code IS NOT DISTINCT FROM e.initial_code AND later.month_no >= e.month_no) AS at_risk,
           count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
    FROM ends e
    GROUP BY initial_code, month_no
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY initial_code ORDER BY month_no) AS survival FROM months
