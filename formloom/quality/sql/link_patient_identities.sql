WITH RECURSIVE identifiers AS (
    SELECT pid, unnest(['number ' || nhc, 'card ' || @text(cip)]) AS identifier FROM clean_patients
), reachable (pid, other) AS (
    SELECT pid, pid FROM clean_patients
    UNION
    SELECT reachable.pid, far.pid
    FROM reachable JOIN identifiers near ON near.pid = reachable.other JOIN identifiers far USING (identifier)
)
SELECT pid, min(other) AS person_pid, count(*) AS registration_count FROM reachable GROUP BY pid
