SELECT biobank_code, count(*) AS row_count, count(DISTINCT nhc) > 1 AS donors_differ
FROM (SELECT codigo_muestra AS biobank_code, nhc FROM clean_biobank_list
      UNION ALL SELECT codi_mostra, nhc_dni FROM clean_biobank_log)
WHERE biobank_code IS NOT NULL
GROUP BY biobank_code
HAVING count(*) > 1
