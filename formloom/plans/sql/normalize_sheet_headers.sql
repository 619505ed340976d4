WITH headers AS (
    SELECT row_id, file_name, generate_subscripts(cells, 1)::INTEGER AS column_no, unnest(cells) AS raw_header
    FROM biobank_list WHERE row_no = 2
), told_apart AS (
    SELECT *, CASE WHEN @text(raw_header) IS NULL THEN column_no::VARCHAR
                   WHEN count(*) OVER (PARTITION BY row_id, @text(raw_header)) > 1
                       THEN @text(raw_header) || ' ' || column_no
                   ELSE @text(raw_header) END AS header
    FROM headers
), names AS (
    SELECT *, replace(replace(strip_accents(header), '%', ' percent '), '#', ' number ') AS spelled,
           lower(trim(regexp_replace(regexp_replace(spelled, '([a-z])([A-Z])', '\1 \2', 'g'),
                                     '[^A-Za-z0-9]+', '_', 'g'), '_')) AS snake,
           CASE WHEN regexp_matches(snake, '^[a-z]') THEN snake ELSE 'x' || snake END AS base
    FROM told_apart
)
SELECT file_name, column_no, raw_header,
       concat_ws('_', base, nullif(row_number() OVER (PARTITION BY row_id, base ORDER BY column_no), 1)) AS clean_name
FROM names
