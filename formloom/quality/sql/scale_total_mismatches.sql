SELECT row_id, pid, fecha_visita, reported_total,
       total_bulbar + total_motor_fino + total_motor_grosero + total_respiratorio AS item_total
FROM clean_scale_visits JOIN (SELECT row_id, @integer(total) AS reported_total FROM esc_val_ela) USING (row_id)
WHERE reported_total <> item_total
