WITH followed AS (
    SELECT record_id, pid,
           (SELECT max(fecha_visita) FROM visit_calendar WHERE pid = r.pid AND fecha_visita <= DATE '2026-02-21') AS last_visit
    FROM allocate_study_ids r
    WHERE record_id NOT IN (SELECT record_id FROM form_status WHERE status <> 1)
)
SELECT *, (DATE '2026-02-21' - last_visit)::INTEGER AS days_since FROM followed WHERE coalesce(days_since >= 183, true)
