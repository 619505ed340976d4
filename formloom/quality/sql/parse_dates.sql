SELECT raw_text, count(*) AS cell_count, @date(raw_text) AS as_date, @sheet_date(raw_text) AS as_sheet_date,
       @timestamp(raw_text) AS as_timestamp
FROM (SELECT unnest([fecha_nacimiento, created_datetime]) AS raw_text FROM pacientes
      UNION ALL SELECT fecha_visita_esc_val_ela FROM esc_val_ela
      UNION ALL SELECT data_obtencio FROM biobank_log)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
