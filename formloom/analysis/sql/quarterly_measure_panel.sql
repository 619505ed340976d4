WITH points AS (
    SELECT pid, measure, fecha_visita AS seen, avg(value) AS value
    FROM (SELECT pid, fecha_visita, 'total' AS measure, total::DOUBLE AS value FROM clean_scale_visits
          UNION ALL SELECT pid, fecha_visita, 'fvc', fvc_sentado FROM clean_respiratory_visits
          UNION ALL SELECT pid, fecha_visita, 'peso', peso FROM clean_nutrition_visits)
    WHERE fecha_visita IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), quarters AS (
    SELECT pid, fecha_diagnostico_ela AS start,
           unnest(range(ceil(min(seen - fecha_diagnostico_ela) / 91)::BIGINT,
                        floor(max(seen - fecha_diagnostico_ela) / 91)::BIGINT + 1))::INTEGER AS quarter_no
    FROM points JOIN clean_clinical_history USING (pid)
    GROUP BY pid, fecha_diagnostico_ela
), panel AS (
    SELECT pid, quarter_no, start + 91 * quarter_no AS panel_date FROM quarters
), sides AS (
    SELECT pid, quarter_no, panel_date, measure,
           max(seen) FILTER (seen <= panel_date) AS d0, arg_max(value, seen) FILTER (seen <= panel_date) AS v0,
           min(seen) FILTER (seen >= panel_date) AS d1, arg_min(value, seen) FILTER (seen >= panel_date) AS v1
    FROM panel JOIN points USING (pid)
    GROUP BY ALL
), estimates AS (
    SELECT *, CASE WHEN d0 = d1 THEN v0 WHEN d1 - d0 <= 365 THEN v0 + (v1 - v0) * ((panel_date - d0) / (d1 - d0)) END AS v
    FROM sides
)
SELECT pid, quarter_no, panel_date, max(v) FILTER (measure = 'total') AS total,
       max(v) FILTER (measure = 'fvc') AS fvc_sentado, max(v) FILTER (measure = 'peso') AS peso
FROM estimates
GROUP BY ALL
