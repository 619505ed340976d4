WITH tested AS (
    SELECT record_id, COLUMNS('estudio_genetico_(ar|atxn2|c9|sod1|tardbp|fus|unc13a)')::INTEGER AS '\1'
    FROM released_records JOIN clean_clinical_history USING (pid) JOIN extract_gene_results USING (pid)
), entries AS (
    SELECT record_id, 6 AS analy_seq, ar AS analy_gene_triplepcr___ar, atxn2 AS analy_gene_triplepcr___atxn2,
           c9 AS analy_gene_triplepcr___c9orf72
    FROM tested WHERE 1 IN (ar, atxn2, c9)
    UNION ALL BY NAME
    SELECT record_id, 1 AS analy_seq, sod1 AS analy_gene_sanger___sod1, tardbp AS analy_gene_sanger___tardbp,
           fus AS analy_gene_sanger___fus, unc13a AS analy_gene_sanger___unc13a
    FROM tested WHERE 1 IN (sod1, tardbp, fus, unc13a)
)
SELECT record_id, 'samples_analytics_arm_1' AS event_name, 'genetic_study' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY analy_seq DESC)::INTEGER AS repeat_instance,
       * EXCLUDE (record_id), DATE '2026-02-21' AS genetstudy_update, 2 AS genetic_study_complete
FROM entries
