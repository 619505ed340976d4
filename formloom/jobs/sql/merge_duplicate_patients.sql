WITH registrations AS (
    SELECT person_pid, nhc, @text(p.cip) AS cip, @text(p.sexo) AS sexo, fecha_nacimiento, exitus, fecha_exitus,
           row_number() OVER (ORDER BY created_datetime NULLS LAST, pid) AS place,
           (SELECT count(*) FROM clean_scale_visits v WHERE v.pid = p.pid) AS scale,
           (SELECT count(*) FROM clean_respiratory_visits v WHERE v.pid = p.pid) AS respiratory,
           (SELECT count(*) FROM clean_nutrition_visits v WHERE v.pid = p.pid) AS nutrition
    FROM clean_patients p JOIN link_patient_identities USING (pid)
)
SELECT person_pid, count(*) AS registration_count, arg_min(nhc, place) AS nhc, arg_min(cip, place) AS cip,
       arg_min(sexo, place) AS sexo, arg_min(fecha_nacimiento, place) AS fecha_nacimiento, max(exitus) AS exitus,
       arg_min(fecha_exitus, place) AS fecha_exitus,
       nullif(concat_ws(',',
           CASE WHEN count(DISTINCT r.nhc) > 1 THEN 'nhc' END,
           CASE WHEN count(DISTINCT r.cip) > 1 THEN 'cip' END,
           CASE WHEN count(DISTINCT r.sexo) > 1 THEN 'sexo' END,
           CASE WHEN count(DISTINCT r.fecha_nacimiento) > 1 THEN 'fecha_nacimiento' END,
           CASE WHEN count(DISTINCT r.exitus) > 1 THEN 'exitus' END,
           CASE WHEN count(DISTINCT r.fecha_exitus) > 1 THEN 'fecha_exitus' END), '') AS conflict_columns,
       sum(scale)::BIGINT AS scale_rows, sum(respiratory)::BIGINT AS respiratory_rows,
       sum(nutrition)::BIGINT AS nutrition_rows
FROM registrations r
GROUP BY person_pid
