WITH typed AS (
    SELECT row_id, pid, @date(fecha_visita_esc_val_ela) AS fecha_visita, @integer(total) AS reported,
           @integer(lenguaje) AS lenguaje, @integer(salivacion) AS salivacion, @integer(deglucion) AS deglucion,
           @integer(escritura) AS escritura, @integer(cortar_sin_peg) AS cortar_sin_peg,
           @integer(cortar_con_peg) AS cortar_con_peg, @integer(vestido) AS vestido, @integer(cama) AS cama,
           @integer(caminar) AS caminar, @integer(subir_escaleras) AS subir_escaleras, @integer(disnea) AS disnea,
           @integer(ortopnea) AS ortopnea, @integer(insuficiencia_respiratoria) AS insuficiencia_respiratoria,
           @integer(kings) AS kings
    FROM esc_val_ela
), scores AS (
    SELECT row_id, pid, fecha_visita, reported,
           map([0, 1, 2, 3, 4], [0, 1, 2, 3, 4])[COLUMNS(* EXCLUDE (row_id, pid, fecha_visita, reported))]
    FROM typed
)
SELECT * EXCLUDE (reported),
       CASE WHEN cortar_sin_peg IS NULL OR cortar_con_peg IS NULL THEN coalesce(cortar_sin_peg, cortar_con_peg)
            WHEN cortar_sin_peg = cortar_con_peg THEN cortar_sin_peg
            WHEN cortar_sin_peg * cortar_con_peg = 0 THEN cortar_sin_peg + cortar_con_peg END AS cortar,
       lenguaje + salivacion + deglucion AS total_bulbar,
       escritura + cortar + vestido AS total_motor_fino,
       cama + caminar + subir_escaleras AS total_motor_grosero,
       disnea + ortopnea + insuficiencia_respiratoria AS total_respiratorio,
       coalesce(total_bulbar + total_motor_fino + total_motor_grosero + total_respiratorio,
                CASE WHEN reported BETWEEN 0 AND 48 THEN reported END) AS total,
       (caminar <= 1 OR vestido <= 1)::INTEGER + (deglucion <= 1)::INTEGER
           + (lenguaje <= 1 AND escritura <= 1)::INTEGER
           + (disnea <= 1 OR insuficiencia_respiratoria <= 2)::INTEGER AS mitos
FROM scores
