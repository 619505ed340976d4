WITH typed AS (
    SELECT *, @number(peso) AS kilos, @number(estatura) AS written_height,
           CASE WHEN written_height BETWEEN 1 AND 2 THEN written_height * 100 ELSE written_height END AS centimetres,
           kilos / nullif(pow(centimetres / 100, 2), 0) AS quotient
    FROM datos_antro
)
SELECT row_id, pid, @date(fecha_visita_datos_antro) AS fecha_visita, kilos AS peso, centimetres AS estatura,
       CASE WHEN isfinite(quotient) THEN round(quotient, 1) ELSE @number(imc_actual) END AS imc_actual,
       @number(peso_premorbido) AS peso_premorbido, @date(fecha_peso_premorbido) AS fecha_peso_premorbido,
       @date(fecha_indicacion_peg) AS fecha_indicacion_peg, @yes_no(portador_peg) AS portador_peg,
       @date(fecha_colocacion_peg) AS fecha_colocacion_peg,
       @yes_no(suplementacion_nutricional_oral) AS suplementacion_nutricional_oral,
       @yes_no(suplementacion_nutricional_entera) AS suplementacion_nutricional_entera
FROM typed
