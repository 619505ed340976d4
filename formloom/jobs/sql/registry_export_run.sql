WITH written (output_name, record_id, repeat_instance) AS (
    SELECT 'patient_ids', record_id, NULL FROM allocate_study_ids
    UNION ALL SELECT 'baseline', record_id, NULL FROM export_baseline_form
    UNION ALL SELECT 'drug_treatment', record_id, repeat_instance FROM form_drug_treatment
    UNION ALL SELECT 'functional_scale', record_id, repeat_instance FROM form_functional_scale
    UNION ALL SELECT 'kings_stage', record_id, repeat_instance FROM form_kings_stage
    UNION ALL SELECT 'quality_of_life', record_id, repeat_instance FROM form_quality_of_life
    UNION ALL SELECT 'vital_capacity', record_id, repeat_instance FROM form_vital_capacity
    UNION ALL SELECT 'advanced_respiratory', record_id, repeat_instance FROM form_advanced_respiratory
    UNION ALL SELECT 'weight', record_id, repeat_instance FROM form_weight
    UNION ALL SELECT 'cognitive_assessment', record_id, repeat_instance FROM form_cognitive_assessment
    UNION ALL SELECT 'genetic_study', record_id, repeat_instance FROM form_genetic_study
    UNION ALL SELECT 'genetic_variations', record_id, repeat_instance FROM form_genetic_variations
    UNION ALL SELECT 'samples', record_id, repeat_instance FROM form_samples
)
SELECT output_name, count(record_id) AS row_count, count(DISTINCT record_id) AS record_count,
       max(repeat_instance) AS max_instance
FROM unnest(['patient_ids', 'baseline', 'drug_treatment', 'functional_scale', 'kings_stage', 'quality_of_life',
             'vital_capacity', 'advanced_respiratory', 'weight', 'cognitive_assessment', 'genetic_study',
             'genetic_variations', 'samples']) outputs (output_name)
LEFT JOIN written USING (output_name)
GROUP BY output_name
