SELECT 'scale' AS source_name, row_id, pid, fecha_visita, total FROM clean_scale_visits
UNION ALL BY NAME
SELECT 'respiratory' AS source_name, row_id, pid, fecha_visita, fvc_sentado FROM clean_respiratory_visits
UNION ALL BY NAME
SELECT 'nutrition' AS source_name, row_id, pid, fecha_visita, peso FROM clean_nutrition_visits
