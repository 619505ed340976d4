-- The last correction to each cell, with the value to store.
SELECT target_table, target_key, target_column, row_id AS correction_id,
       CASE WHEN starts_with(target_column, 'fecha_') AND regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN array_to_string(list_reverse(string_split(new_value, '-')), '-')
            ELSE new_value END AS stored_value
FROM corrections
QUALIFY row_id = max(row_id) OVER (PARTITION BY target_table, target_key, target_column)
