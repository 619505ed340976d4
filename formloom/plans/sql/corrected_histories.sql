SELECT target_key AS pid,
       cell['fecha_visita_datos_clinicos'] AS fecha_visita_datos_clinicos,
       cell['fecha_inicio_clinica'] AS fecha_inicio_clinica,
       cell['fecha_diagnostico_ela'] AS fecha_diagnostico_ela,
       cell['riluzol'] AS riluzol,
       cell['fecha_inicio_riluzol'] AS fecha_inicio_riluzol,
       cell['historia_familiar_motoneurona'] AS historia_familiar_motoneurona,
       cell['historia_familiar_demencia'] AS historia_familiar_demencia,
       cell['fumador'] AS fumador,
       cell['estudio_genetico_c9'] AS estudio_genetico_c9,
       cell['resultado_estudio_c9'] AS resultado_estudio_c9,
       cell['estudio_genetico_sod1'] AS estudio_genetico_sod1,
       cell['resultado_estudio_sod1'] AS resultado_estudio_sod1,
       cell['estudio_genetico_otro'] AS estudio_genetico_otro,
       cell['fenotipo_al_diagnostico'] AS fenotipo_al_diagnostico,
       cell['fenotipo_al_diagnostico_otro'] AS fenotipo_al_diagnostico_otro,
       cell['fenotipo_al_exitus'] AS fenotipo_al_exitus,
       cell['fenotipo_al_exitus_otro'] AS fenotipo_al_exitus_otro
FROM corrected_rows
WHERE target_table = 'datos_clinicos'
