SELECT record_id, pid FROM allocate_study_ids QUALIFY count(*) OVER (PARTITION BY pid) = 1
