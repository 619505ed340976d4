WITH spans AS (
    SELECT initial_code, fecha_diagnostico_ela AS first_day,
           CASE WHEN fecha_exitus <= DATE '2026-02-21' THEN fecha_exitus END AS death,
           coalesce(death, greatest(first_day, last_visit)) AS last_day
    FROM clean_patients JOIN clean_clinical_history USING (pid) JOIN phenotype_codes USING (pid)
    LEFT JOIN (
        SELECT pid, max(fecha_visita) AS last_visit FROM visit_calendar WHERE fecha_visita <= DATE '2026-02-21' GROUP BY pid
    ) USING (pid)
    WHERE fecha_diagnostico_ela <= DATE '2026-02-21'
), years AS (
    SELECT *, unnest(generate_series(year(first_day), year(last_day)))::INTEGER AS y
    FROM spans WHERE first_day <= last_day
)
SELECT initial_code, y AS calendar_year, count(*) FILTER (year(first_day) = y) AS new_cases,
       count(*) FILTER (year(death) = y) AS deaths, count(*) FILTER (death IS NULL AND year(last_day) = y) AS censored,
       count(*) FILTER (year(last_day) > y) AS followed_at_end,
       sum(least(last_day, make_date(y, 12, 31)) - greatest(first_day, make_date(y, 1, 1)) + 1)
           / 365.25::DOUBLE AS person_years,
       100 * deaths / person_years AS death_rate
FROM years
GROUP BY initial_code, y
