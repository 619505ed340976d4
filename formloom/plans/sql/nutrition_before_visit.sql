WITH first_of_day AS (
    SELECT * FROM clean_nutrition_visits
    WHERE fecha_visita IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pid, fecha_visita ORDER BY row_id) = 1
)
SELECT s.row_id, s.pid, s.fecha_visita, n.row_id AS nutrition_row_id, n.fecha_visita AS nutrition_date,
       n.fecha_colocacion_peg
FROM clean_scale_visits s ASOF LEFT JOIN first_of_day n ON s.pid = n.pid AND s.fecha_visita >= n.fecha_visita
