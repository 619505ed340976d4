SELECT record_id, nhc FROM allocate_study_ids QUALIFY count(*) OVER (PARTITION BY nhc) = 1
