SELECT * REPLACE (
    @whole(nhc) AS nhc,
    @text(comparte_con_grupos) IS NULL AS comparte_con_grupos,
    @text(comparte_con_registros) IS NULL AS comparte_con_registros,
    @text(consiente_relacionados) IS NULL AS consiente_relacionados,
    @text(consiente_contacto) IS NULL AS consiente_contacto,
    @text(interesado_ensayos) IS NULL AS interesado_ensayos,
    @text(email) AS email,
    @text(subestudio) AS subestudio
)
FROM consents
