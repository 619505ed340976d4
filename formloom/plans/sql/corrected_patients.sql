SELECT target_key AS pid,
       cell['nhc'] AS nhc,
       cell['cip'] AS cip,
       cell['sexo'] AS sexo,
       cell['fecha_nacimiento'] AS fecha_nacimiento,
       cell['provincia_nacimiento'] AS provincia_nacimiento,
       cell['codigo_postal'] AS codigo_postal,
       cell['estudios'] AS estudios,
       cell['situacion_laboral_actual'] AS situacion_laboral_actual,
       cell['situacion_laboral_actual_otra'] AS situacion_laboral_actual_otra,
       cell['exitus'] AS exitus,
       cell['fecha_exitus'] AS fecha_exitus,
       cell['created_datetime'] AS created_datetime
FROM corrected_rows
WHERE target_table = 'pacientes'
