WITH split AS (
    SELECT record_id, @whole(nhc) AS nhc, @text(cip) AS cip, @text(pid) AS pid,
           CASE WHEN regexp_full_match(record_id, '[0-9]{1,18}-[0-9]{1,18}')
                THEN string_split(record_id, '-')::BIGINT[] END AS parts
    FROM study_ids
)
SELECT * EXCLUDE (parts), parts[1] AS site_id, parts[2] AS record_number,
       row_number() OVER (ORDER BY parts NULLS LAST, record_id) AS ledger_position
FROM split
