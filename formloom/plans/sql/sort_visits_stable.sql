SELECT row_id, pid, fecha_visita,
       row_number() OVER (ORDER BY pid NULLS LAST, fecha_visita NULLS LAST, row_id) AS sort_position,
       row_number() OVER (PARTITION BY pid ORDER BY fecha_visita NULLS LAST, row_id) AS visit_no
FROM clean_scale_visits
