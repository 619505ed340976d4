SELECT * FROM allocate_study_ids WHERE record_id NOT IN (SELECT label_text FROM code_lists WHERE list_name = 'withheld')
