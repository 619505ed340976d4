SELECT target_key AS id,
       row_id,
       cell['pid'] AS pid,
       cell['fecha_visita_fun_res'] AS fecha_visita_fun_res,
       cell['fvc_sentado'] AS fvc_sentado,
       cell['fvc_sentado_absoluto'] AS fvc_sentado_absoluto,
       cell['fvc_estirado'] AS fvc_estirado,
       cell['fvc_estirado_absoluto'] AS fvc_estirado_absoluto,
       cell['pim'] AS pim,
       cell['pem'] AS pem,
       cell['pns'] AS pns,
       cell['ph_sangre_arterial'] AS ph_sangre_arterial,
       cell['pao2'] AS pao2,
       cell['paco2'] AS paco2,
       cell['hco3'] AS hco3,
       cell['sao2_media'] AS sao2_media,
       cell['ct90'] AS ct90,
       cell['portador_vmni'] AS portador_vmni,
       cell['fecha_indicacion_vmni'] AS fecha_indicacion_vmni
FROM corrected_rows JOIN (SELECT id AS target_key, row_id FROM fun_res) USING (target_key)
WHERE target_table = 'fun_res'
