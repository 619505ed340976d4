WITH starts AS (
    SELECT pid, 'riluzole' AS treatment, fecha_inicio_riluzol AS start_date FROM clean_clinical_history WHERE riluzol
    UNION ALL
    SELECT pid, 'ventilation', min(fecha_visita) FROM clean_respiratory_visits WHERE portador_vmni GROUP BY pid
    UNION ALL
    SELECT pid, 'tube', min(fecha_visita) FROM clean_nutrition_visits WHERE portador_peg GROUP BY pid
), pairs AS (
    SELECT s.*, {'row_id': row_id, 'day': fecha_visita, 'total': total} AS score, fecha_visita - start_date AS days,
           start_date IS NULL AND fecha_visita IS NULL AS undated
    FROM starts s LEFT JOIN clean_scale_visits v ON s.pid = v.pid AND total IS NOT NULL
    WHERE s.pid IS NOT NULL
), nearest AS (
    SELECT pid, treatment, start_date,
           first(score ORDER BY days DESC, score.row_id) FILTER (days BETWEEN -180 AND 0 OR undated) AS b,
           first(score ORDER BY days, score.row_id) FILTER (days BETWEEN 1 AND 180) AS a
    FROM pairs
    GROUP BY pid, treatment, start_date
)
SELECT pid, treatment, start_date, b.row_id AS before_row_id, b.day AS before_date, b.total AS before_total,
       a.row_id AS after_row_id, a.day AS after_date, a.total AS after_total,
       (a.total - b.total) * 30.4375::DOUBLE / (a.day - b.day) AS monthly_change
FROM nearest
