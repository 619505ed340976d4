SELECT nhc, count(*) AS form_count,
       count(DISTINCT [comparte_con_grupos, comparte_con_registros, consiente_relacionados, consiente_contacto,
                       interesado_ensayos]) FILTER (fecha_ci IS NOT NULL) > 1 AS choices_differ,
       count(*) FILTER (fecha_retirada_ci < fecha_ci) > 0 AS withdrawn_before_signing,
       count(fecha_retirada_ci) > 0 AND count(fecha_ci) FILTER (fecha_retirada_ci IS NULL) > 0 AS withdrawn_on_some_forms,
       count(fecha_ci) = 0 AS never_signed
FROM clean_consents
WHERE nhc IS NOT NULL
GROUP BY nhc
HAVING choices_differ OR withdrawn_before_signing OR withdrawn_on_some_forms OR never_signed
