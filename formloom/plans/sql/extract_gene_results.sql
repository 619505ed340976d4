WITH segments AS (
    SELECT pid, estudio_genetico_otro AS notes,
           regexp_extract_all(notes, 'ATA?XN2 *([^@]+)', 1)[1] AS atxn2,
           regexp_extract_all(notes, 'TARDBP ([^@]+)', 1)[1] AS tardbp,
           regexp_extract_all(notes, 'FUS ([^@]+)', 1)[1] AS fus,
           regexp_extract_all(notes, 'UNCA?13A ([^@]+)', 1)[1] AS unc13a,
           try_cast(regexp_extract(atxn2, '([0-9]+) */ *([0-9]+)', 1) AS INTEGER) AS a1,
           try_cast(regexp_extract(atxn2, '([0-9]+) */ *([0-9]+)', 2) AS INTEGER) AS a2,
           'ALTERAT|ALTERADO|HOMOCIGOTO|PATOGENIC|POSITIU|POSITIVO' AS variant,
           ['Normal', 'Alterado'] AS results
    FROM clean_clinical_history
)
SELECT pid,
       regexp_matches(notes, 'ATA?XN2') AS estudio_genetico_atxn2,
       regexp_matches(notes, 'KENNEDY|\bAR\b') AS estudio_genetico_ar,
       contains(notes, 'TARDBP') AS estudio_genetico_tardbp,
       contains(notes, 'FUS') AS estudio_genetico_fus,
       regexp_matches(notes, 'UNCA?13A') AS estudio_genetico_unc13a,
       a1 AS numero_repeticiones_atxn2_a1,
       a2 AS numero_repeticiones_atxn2_a2,
       CASE WHEN a1 > 26 OR a2 > 26 THEN 'Alterado'
            WHEN a1 IS NOT NULL AND a2 IS NOT NULL THEN 'Normal'
            ELSE results[1 + contains(atxn2, 'INTERMEDI')::INTEGER] END AS resultado_estudio_atxn2,
       results[1 + regexp_matches(tardbp, variant)::INTEGER] AS resultado_estudio_tardbp,
       results[1 + regexp_matches(fus, variant)::INTEGER] AS resultado_estudio_fus,
       results[1 + regexp_matches(unc13a, variant)::INTEGER] AS resultado_estudio_unc13a
FROM segments
