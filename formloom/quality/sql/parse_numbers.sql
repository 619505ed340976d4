SELECT raw_text, count(*) AS cell_count, @number(raw_text) AS as_number, @whole(raw_text) AS as_whole
FROM (SELECT unnest([fvc_sentado, fvc_sentado_absoluto, fvc_estirado, fvc_estirado_absoluto, pim, pem, pns,
                     ph_sangre_arterial, pao2, paco2, hco3, sao2_media, ct90]) AS raw_text FROM fun_res)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
