SELECT row_id, nhc, cohort_id, fecha, @text(version_ecas) AS version_ecas, @text(idioma) AS idioma, @text(modo) AS modo,
       CASE WHEN NOT isnan(escolaridad) THEN escolaridad END AS escolaridad,
       @number(nombrar) AS nombrar, @number(comprension) AS comprension, @number(recuerdo) AS recuerdo,
       @number(deletreo) AS deletreo, @number(fluidez_p) AS fluidez_p, @number(secuencia) AS secuencia,
       @number(alternancia) AS alternancia, @number(fluidez_t) AS fluidez_t, @number(puntos) AS puntos,
       @number(cubos) AS cubos, @number(numeros) AS numeros, @number(frases) AS frases, @number(social) AS social,
       @number(retencion) AS retencion, @number(reconocimiento) AS reconocimiento, @number(lenguaje) AS lenguaje,
       @number(fluidez) AS fluidez, @number(ejecutiva) AS ejecutiva, @number(memoria) AS memoria,
       @number(visuoespacial) AS visuoespacial, @number(ela_e) AS ela_e, @number(ela_ne) AS ela_ne, total,
       @number(conducta_total) AS conducta_total, @number(psicosis) AS psicosis, @number(total_ec) AS total_ec,
       @text(resultado_ec) AS resultado_ec
FROM cohort_rows
WHERE hoja = 'ECAS'
