WITH kinds (source_table, source_column, kind, low, high) AS (
    SELECT 'esc_val_ela', unnest(['lenguaje', 'salivacion', 'deglucion', 'escritura', 'cortar_sin_peg', 'cortar_con_peg',
                                  'vestido', 'cama', 'caminar', 'subir_escaleras', 'disnea', 'ortopnea',
                                  'insuficiencia_respiratoria', 'kings']), 'whole', 0, 4
    UNION ALL SELECT 'fun_res', unnest(['fvc_sentado', 'fvc_sentado_absoluto', 'fvc_estirado', 'fvc_estirado_absoluto',
                                        'pim', 'pem', 'pns']), 'whole', NULL, NULL
    UNION ALL SELECT 'fun_res', unnest(['sao2_media', 'ct90']), 'number', NULL, NULL
    UNION ALL SELECT 'fun_res', unnest(['fecha_visita_fun_res', 'fecha_indicacion_vmni']), 'date', NULL, NULL
    UNION ALL SELECT 'datos_antro', unnest(['peso', 'estatura', 'imc_actual', 'peso_premorbido']), 'number', NULL, NULL
    UNION ALL SELECT 'datos_antro', unnest(['fecha_visita_datos_antro', 'fecha_peso_premorbido', 'fecha_indicacion_peg',
                                            'fecha_colocacion_peg']), 'date', NULL, NULL
    UNION ALL SELECT 'datos_antro', unnest(['portador_peg', 'suplementacion_nutricional_oral',
                                            'suplementacion_nutricional_entera']), 'yes/no', NULL, NULL
    UNION ALL VALUES ('esc_val_ela', 'total', 'whole', 0, 48),
                     ('esc_val_ela', 'fecha_visita_esc_val_ela', 'date', NULL, NULL),
                     ('esc_val_ela', 'created_datetime', 'timestamp', NULL, NULL),
                     ('fun_res', 'ph_sangre_arterial', 'number', 7, 8),
                     ('fun_res', 'pao2', 'number', 60, 250),
                     ('fun_res', 'paco2', 'number', 10, 100),
                     ('fun_res', 'hco3', 'number', 10, 45),
                     ('fun_res', 'portador_vmni', 'yes/no', NULL, NULL)
), cells AS (
    SELECT 'esc_val_ela' AS source_table, row_id, source_column, cell
    FROM esc_val_ela UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL SELECT 'fun_res', row_id, source_column, cell
    FROM fun_res UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL SELECT 'datos_antro', row_id, source_column, cell
    FROM datos_antro UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(* EXCLUDE (row_id))))
), classed AS (
    SELECT source_table, source_column, if(kind = 'whole', @integer(cell), @number(cell)) AS amount,
           CASE WHEN row_id IS NULL THEN NULL
                WHEN @text(cell) IS NULL THEN 'missing'
                WHEN CASE kind WHEN 'date' THEN @date(cell) IS NULL WHEN 'timestamp' THEN @timestamp(cell) IS NULL
                               WHEN 'yes/no' THEN @yes_no(cell) IS NULL ELSE amount IS NULL END THEN 'unreadable'
                WHEN source_column = 'ph_sangre_arterial' AND amount BETWEEN 700 AND 800 THEN 'valid'
                WHEN amount NOT BETWEEN low AND high THEN 'out of range'
                ELSE 'valid' END AS class
    FROM kinds LEFT JOIN cells USING (source_table, source_column)
)
SELECT source_table, source_column, count(*) FILTER (class = 'missing') AS missing_count,
       count(*) FILTER (class = 'unreadable') AS unreadable_count,
       count(*) FILTER (class = 'out of range') AS out_of_range_count, count(*) FILTER (class = 'valid') AS valid_count
FROM classed
GROUP BY ALL
