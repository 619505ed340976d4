WITH draws AS (
    SELECT nhc_dni, data_obtencio, count(*) AS tube_count FROM clean_biobank_log
    WHERE nhc_dni IS NOT NULL AND data_obtencio IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT nhc, row_id, fecha_visita, total FROM clean_scale_visits JOIN clean_patients USING (pid) WHERE total IS NOT NULL
)
SELECT draws.*, row_id AS scale_row_id, total, (fecha_visita - data_obtencio)::INTEGER AS gap_days
FROM draws LEFT JOIN scored ON nhc = nhc_dni AND fecha_visita BETWEEN data_obtencio - 90 AND data_obtencio + 90
QUALIFY row_number() OVER (PARTITION BY nhc_dni, data_obtencio ORDER BY abs(gap_days), gap_days, row_id) = 1
