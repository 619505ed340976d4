SELECT pid, count(*) AS point_count, min(fecha_visita) AS first_visit, max(fecha_visita) AS last_visit,
       avg(total) AS mean_total, regr_slope(total, (fecha_visita - DATE '2020-01-01') / 30.4375) AS monthly_slope
FROM clean_scale_visits
WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL AND total IS NOT NULL
GROUP BY pid
HAVING count(DISTINCT fecha_visita) > 1
