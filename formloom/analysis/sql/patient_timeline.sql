SELECT source_name, row_id, pid, fecha_visita, row_number() OVER so_far AS step_no,
       last_value(total IGNORE NULLS) OVER so_far AS last_total,
       last_value(fvc_sentado IGNORE NULLS) OVER so_far AS last_fvc,
       last_value(peso IGNORE NULLS) OVER so_far AS last_weight
FROM all_visits
WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL
WINDOW so_far AS (PARTITION BY pid ORDER BY fecha_visita, source_name, row_id)
