SELECT row_id, file_name,
       nullif(trim(COLUMNS(* EXCLUDE (row_id, file_name)), ' ' || chr(9) || chr(10) || chr(13)), '')
FROM biobank_log
