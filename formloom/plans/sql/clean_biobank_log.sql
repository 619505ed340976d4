WITH typed AS (
    SELECT * REPLACE (@whole(nhc_dni) AS nhc_dni, @sheet_date(data_obtencio) AS data_obtencio),
           @sheet_date(data_entrada_bb)::TIMESTAMP AS midnight,
           @number(hora_entrada) AS arrived, @number(hora_congelacio) AS frozen
    FROM fill_biobank_log
)
SELECT row_id, file_name, codi_origen, nhc_dni, data_obtencio, codi_biobanc, muestra,
       CASE WHEN floor(arrived) = 0 THEN midnight + to_seconds(round_even(arrived * 86400, 0)) END AS data_entrada_bb,
       CASE WHEN floor(frozen) = 0 THEN midnight + to_seconds(round_even(frozen * 86400, 0)) END AS data_congelacio,
       estat_mostra, hora_inici_processament, tipus_de_mostra, conservacio, data_sortida,
       ubicacio_1, ubicacio_2, ubicacio_3, codi_mostra, volum_ul, observacions,
       round((data_obtencio - min(data_obtencio) OVER (PARTITION BY nhc_dni)) / 182.625)::INTEGER AS index_mostra
FROM typed
