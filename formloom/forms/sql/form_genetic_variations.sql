WITH results AS (
    SELECT record_id, numero_repeticiones_atxn2_a1 AS a1, numero_repeticiones_atxn2_a2 AS a2,
           unnest([1, 2, 3, 4, 5, 6]) AS gene_no,
           unnest([resultado_estudio_c9, resultado_estudio_atxn2, resultado_estudio_sod1, resultado_estudio_tardbp,
                   resultado_estudio_fus, resultado_estudio_unc13a]) AS outcome
    FROM released_records JOIN clean_clinical_history USING (pid) JOIN extract_gene_results USING (pid)
)
SELECT record_id, 'samples_analytics_arm_1' AS event_name, 'genetic_variations' AS repeat_instrument,
       row_number() OVER (PARTITION BY record_id ORDER BY gene_no)::INTEGER AS repeat_instance,
       ['HGNC:28337', 'HGNC:10555', 'HGNC:11179', 'HGNC:11571', 'HGNC:4010', 'HGNC:23150'][gene_no] AS gen_gene,
       if(gene_no <= 2, 2, 1) AS gen_alle1_var_typ_2, [999, a1][gene_no] AS gen_alle1_cnv_n,
       if(gene_no = 1, 4, NULL) AS gen_alle1_fx, if(gene_no <= 2, 1, 98) AS clin_criteria,
       if(gene_no <= 2, 2, 1) AS genetic_variations_complete, if(gene_no = 2, a2, NULL) AS gen_alle2_cnv_n,
       DATE '2026-02-21' AS genetanaly_update
FROM results
WHERE outcome = 'Alterado'
