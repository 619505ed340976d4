SELECT row_id, nhc, nullif(cohort_id, 'N/A') AS cohort_id, nullif(@text(visita_inclusion), 'N/A') AS visita_inclusion
FROM cohort_rows
WHERE hoja = 'Pacientes'
