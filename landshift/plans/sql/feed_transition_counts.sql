-- Consecutive run pairs of two listed statuses over all areas.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS rk
                   FROM site_observations) WHERE rk = 1
), d AS (
    SELECT *, CASE WHEN regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                   THEN try_strptime(observed_on, '%d-%m-%Y')::DATE END AS dd
    FROM cur
), o AS (
    SELECT area_id, obs_id, dd, last_value(change_status IGNORE NULLS) OVER (
               PARTITION BY area_id ORDER BY dd, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM d WHERE dd IS NOT NULL
), t AS (
    SELECT area_id, obs_id, dd, regexp_replace(coalesce(filled, 'Unknown'), '^\s+|\s+$', '', 'g') AS st FROM o
), m AS (
    SELECT *, lag(st) OVER (PARTITION BY area_id ORDER BY dd, obs_id) AS prev,
           row_number() OVER (PARTITION BY area_id ORDER BY dd, obs_id) AS rn
    FROM t
), runs AS (
    SELECT area_id, dd, st, lag(st) OVER (PARTITION BY area_id ORDER BY rn) AS prev_run,
           lead(dd) OVER (PARTITION BY area_id ORDER BY rn) AS nd
    FROM m WHERE prev IS NULL OR prev <> st
)
SELECT prev_run AS from_status, st AS to_status, count(*)::BIGINT AS n_transitions
FROM runs WHERE prev_run IN ('Greenland', 'Land Cleared', 'Prior Construction', 'Excavation', 'Materials Dumped', 'Materials Introduced', 'Construction Started', 'Construction Midway', 'Construction Done', 'Operational') AND st IN ('Greenland', 'Land Cleared', 'Prior Construction', 'Excavation', 'Materials Dumped', 'Materials Introduced', 'Construction Started', 'Construction Midway', 'Construction Done', 'Operational')
GROUP BY 1, 2
