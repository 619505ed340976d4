SELECT * REPLACE (
    @whole(nhc) AS nhc,
    @date(fecha_nacimiento) AS fecha_nacimiento,
    @yes_no(exitus) AS exitus,
    @date(fecha_exitus) AS fecha_exitus,
    @timestamp(created_datetime) AS created_datetime
)
FROM corrected_patients
