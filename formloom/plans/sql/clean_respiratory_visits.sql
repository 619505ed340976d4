WITH typed AS (
    SELECT id, row_id, pid, @date(fecha_visita_fun_res) AS fecha_visita,
           @integer(fvc_sentado) AS fvc_sentado, @integer(fvc_sentado_absoluto) AS fvc_sentado_absoluto,
           @integer(fvc_estirado) AS fvc_estirado, @integer(fvc_estirado_absoluto) AS fvc_estirado_absoluto,
           @integer(pim) AS pim, @integer(pem) AS pem, @integer(pns) AS pns,
           @number(ph_sangre_arterial) AS ph_sangre_arterial, @number(pao2) AS pao2, @number(paco2) AS paco2,
           @number(hco3) AS hco3, @number(sao2_media) AS sao2_media, @number(ct90) AS ct90,
           @yes_no(portador_vmni) AS portador_vmni, @date(fecha_indicacion_vmni) AS fecha_indicacion_vmni
    FROM corrected_respiratory
)
SELECT * REPLACE (
    CASE WHEN ph_sangre_arterial BETWEEN 7 AND 8 THEN ph_sangre_arterial
         WHEN ph_sangre_arterial BETWEEN 700 AND 800 THEN ph_sangre_arterial / 100 END AS ph_sangre_arterial,
    CASE WHEN pao2 BETWEEN 60 AND 250 THEN pao2 END AS pao2,
    CASE WHEN paco2 BETWEEN 10 AND 100 THEN paco2 END AS paco2,
    CASE WHEN hco3 BETWEEN 10 AND 45 THEN hco3 END AS hco3
)
FROM typed
