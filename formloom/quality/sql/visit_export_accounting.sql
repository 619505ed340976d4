WITH candidates (form_name, pid, due) AS (
    SELECT 'functional_scale', pid,
           coalesce(lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido, cama,
                    caminar, subir_escaleras, disnea, ortopnea, insuficiencia_respiratoria, total) IS NOT NULL
    FROM clean_scale_visits
    UNION ALL
    SELECT 'kings_stage', pid, fecha_visita IS NOT NULL AND kings IS NOT NULL FROM clean_scale_visits
    UNION ALL
    SELECT 'vital_capacity', pid,
           coalesce(fvc_sentado, fvc_sentado_absoluto, fvc_estirado, fvc_estirado_absoluto) IS NOT NULL
    FROM clean_respiratory_visits
    UNION ALL
    SELECT 'advanced_respiratory', pid,
           coalesce(pim, pem, pns, ct90, sao2_media, ph_sangre_arterial, paco2, pao2, hco3) IS NOT NULL
    FROM clean_respiratory_visits
    UNION ALL
    SELECT 'weight', pid, fecha_visita IS NOT NULL AND peso IS NOT NULL FROM clean_nutrition_visits
)
SELECT form_name, count(*) AS source_rows, count(*) FILTER (NOT due) AS unfit_rows,
       count(*) FILTER (due AND claims = 0) AS unclaimed_rows, count(*) FILTER (due AND claims > 1) AS disputed_rows,
       count(*) FILTER (due AND claims = 1) AS exported_rows
FROM (SELECT *, (SELECT count(*) FROM allocate_study_ids r WHERE r.pid = c.pid) AS claims FROM candidates c)
GROUP BY form_name
