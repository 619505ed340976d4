SELECT record_id, 'visits_arm_1' AS event_name, 'advanced_respiratory_data' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY fecha_visita NULLS LAST, row_id)::INTEGER AS repeat_instance,
       fecha_visita AS respiratory_date, pim AS mip_cmh2o, pem AS mep_cmh2o, pns AS snip, ct90 AS sleep_under90,
       sao2_media AS spo2_media, ph_sangre_arterial AS ph, paco2 AS pco2, pao2 AS po2, hco3,
       DATE '2026-02-21' AS resp_update, 2 AS advanced_respiratory_data_complete
FROM clean_respiratory_visits JOIN sole_record_of_pid USING (pid)
WHERE coalesce(pim, pem, pns, ct90, sao2_media, ph_sangre_arterial, paco2, pao2, hco3) IS NOT NULL
