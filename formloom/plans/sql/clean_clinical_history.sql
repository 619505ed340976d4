SELECT * REPLACE (
    @date(fecha_visita_datos_clinicos) AS fecha_visita_datos_clinicos,
    @date(fecha_inicio_clinica) AS fecha_inicio_clinica,
    @date(fecha_diagnostico_ela) AS fecha_diagnostico_ela,
    @date(fecha_inicio_riluzol) AS fecha_inicio_riluzol,
    @yes_no(riluzol) AS riluzol,
    @yes_no(historia_familiar_motoneurona) AS historia_familiar_motoneurona,
    @yes_no(historia_familiar_demencia) AS historia_familiar_demencia,
    @yes_no(estudio_genetico_c9) AS estudio_genetico_c9,
    @yes_no(estudio_genetico_sod1) AS estudio_genetico_sod1,
    nullif(fumador, 'NS/NC') AS fumador,
    nullif(resultado_estudio_c9, 'NS/NC') AS resultado_estudio_c9,
    nullif(resultado_estudio_sod1, 'NS/NC') AS resultado_estudio_sod1
)
FROM corrected_histories
