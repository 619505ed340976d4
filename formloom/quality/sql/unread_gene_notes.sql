SELECT pid, estudio_genetico_otro AS note_text,
       estudio_genetico_atxn2 OR estudio_genetico_ar OR estudio_genetico_tardbp OR estudio_genetico_fus
           OR estudio_genetico_unc13a AS names_known_gene,
       regexp_matches(estudio_genetico_otro, 'ALTERAT|ALTERADO|HOMOCIGOTO|PATOGENIC|POSITIU|POSITIVO', 'i')
           AS mentions_variant
FROM clean_clinical_history JOIN extract_gene_results USING (pid)
WHERE @text(estudio_genetico_otro) IS NOT NULL AND resultado_estudio_atxn2 IS NULL
  AND resultado_estudio_tardbp IS NULL AND resultado_estudio_fus IS NULL AND resultado_estudio_unc13a IS NULL
