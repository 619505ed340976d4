SELECT * FROM correctable_cells WHERE correction_id IS NOT NULL
