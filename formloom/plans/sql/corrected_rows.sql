-- Each row of the three correctable tables as a map from column name to corrected text.
SELECT target_table, target_key, map_from_entries(list((target_column, stored_value))) AS cell
FROM correctable_cells
GROUP BY ALL
