SELECT nullif(pid, '') AS pid, nhc::VARCHAR AS nhc, nullif(codigo_postal, '') AS codigo_postal,
       strftime(fecha_nacimiento, '%Y-%m-%d') AS fecha_nacimiento, strftime(created_datetime, '%Y-%m-%d') AS created_datetime,
       nullif(situacion_laboral_actual_otra, '') AS situacion_laboral_actual_otra
FROM clean_patients
