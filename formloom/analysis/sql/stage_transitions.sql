WITH last_of_day AS (
    SELECT pid, fecha_visita, kings FROM clean_scale_visits
    WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL AND kings IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pid, fecha_visita ORDER BY row_id DESC) = 1
)
SELECT earlier.kings AS from_stage, later.kings AS to_stage, count(*) AS transition_count,
       count(DISTINCT later.pid) AS patient_count, avg(later.fecha_visita - earlier.fecha_visita) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.kings) AS transition_share
FROM last_of_day later ASOF JOIN last_of_day earlier ON later.pid = earlier.pid AND later.fecha_visita > earlier.fecha_visita
GROUP BY earlier.kings, later.kings
