SELECT pid, max(fecha_visita) AS fecha_ultima_visita FROM visit_calendar GROUP BY pid
