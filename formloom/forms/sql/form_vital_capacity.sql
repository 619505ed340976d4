SELECT record_id, 'visits_arm_1' AS event_name, 'fvc_info' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY fecha_visita NULLS LAST, row_id)::INTEGER AS repeat_instance,
       fecha_visita AS fvc_date, fvc_sentado AS fvc_basal_perc, fvc_sentado_absoluto AS fvc_basal_ml,
       fvc_estirado AS fvc_decub_perc, fvc_estirado_absoluto AS fvc_decub_ml,
       DATE '2026-02-21' AS fvc_update, 2 AS fvc_info_complete
FROM clean_respiratory_visits JOIN sole_record_of_pid USING (pid)
WHERE coalesce(fvc_sentado, fvc_sentado_absoluto, fvc_estirado, fvc_estirado_absoluto) IS NOT NULL
