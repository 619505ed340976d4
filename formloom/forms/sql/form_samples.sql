WITH tubes AS (
    SELECT nhc, coalesce(fecha_muestra, fecha_donacion_recepcion, fecha_de_entrada) AS collected,
           'list_sample' AS list_name, tipo_muestra AS label_text, codigo_muestra AS code
    FROM clean_biobank_list
    UNION ALL
    SELECT nhc_dni, data_obtencio, 'log_sample', tipus_de_mostra, codi_mostra FROM clean_biobank_log
)
SELECT record_id, 'samples_analytics_arm_1' AS event_name, 'samples' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id
                          ORDER BY collected NULLS LAST, coalesce(code_value, 99), code NULLS LAST)::INTEGER AS repeat_instance,
       collected AS sample_collection_date, coalesce(code_value, 99) AS sample_type, code AS biobank_code,
       1 AS sample_storage, 'Registry Biobank' AS biobank_name, 'https://biobank.example/' AS biobank_link,
       DATE '2026-02-21' AS spl_update, 2 AS samples_complete
FROM tubes JOIN sole_record_of_nhc USING (nhc) LEFT JOIN code_lists USING (list_name, label_text)
