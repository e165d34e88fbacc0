-- Feed sequences per area by windows over each area's whole history.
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
), per AS (
    SELECT area_id, date_diff('day', min(dd), max(dd)) AS span, sum(CASE WHEN st IN ('Greenland', 'Prior Construction') AND nd IS NOT NULL THEN date_diff('day', dd, nd) ELSE 0 END) AS pre, sum(CASE WHEN st IN ('Land Cleared', 'Excavation') AND nd IS NOT NULL THEN date_diff('day', dd, nd) ELSE 0 END) AS site_prep, sum(CASE WHEN st IN ('Materials Dumped', 'Materials Introduced') AND nd IS NOT NULL THEN date_diff('day', dd, nd) ELSE 0 END) AS materials, sum(CASE WHEN st IN ('Construction Started', 'Construction Midway', 'Construction Done') AND nd IS NOT NULL THEN date_diff('day', dd, nd) ELSE 0 END) AS construction, sum(CASE WHEN st IN ('Operational') AND nd IS NOT NULL THEN date_diff('day', dd, nd) ELSE 0 END) AS post
    FROM runs GROUP BY area_id
), cnt AS (
    SELECT area_id, count(*) AS n_obs, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> st) AS cf FROM m GROUP BY area_id
)
SELECT area_id, n_obs::BIGINT AS n_obs, cf::BIGINT AS change_status_frequency, (cf + 1)::BIGINT AS timeline_len,
       span::INTEGER AS total_duration_days, pre::INTEGER AS phase_days_pre, site_prep::INTEGER AS phase_days_site_prep, materials::INTEGER AS phase_days_materials, construction::INTEGER AS phase_days_construction, post::INTEGER AS phase_days_post
FROM cnt JOIN per USING (area_id)
