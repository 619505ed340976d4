SELECT * REPLACE (@whole(nhc) AS nhc, @text(cohort_id) AS cohort_id, @number(total) AS total) FROM cohort_book
