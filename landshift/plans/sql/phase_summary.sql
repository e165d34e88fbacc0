-- Status changes, runs, duration and phase days per area, by window functions over long slots.
WITH slots AS (
    SELECT area_id, s.slot, s.date_text, s.status
    FROM parcels, unnest([{'slot': 0, 'date_text': date0, 'status': change_status_date0},
                          {'slot': 1, 'date_text': date1, 'status': change_status_date1},
                          {'slot': 2, 'date_text': date2, 'status': change_status_date2},
                          {'slot': 3, 'date_text': date3, 'status': change_status_date3},
                          {'slot': 4, 'date_text': date4, 'status': change_status_date4}]) AS t(s)
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                   THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS d
    FROM slots
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY d ASC NULLS LAST, slot) - 1 AS pos,
           count(d) OVER (PARTITION BY area_id) AS n_dated
    FROM parsed
), filled AS (
    SELECT *, CASE WHEN n_dated > 0 THEN coalesce(status, last_value(status IGNORE NULLS) OVER (
                  PARTITION BY area_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                   ELSE status END AS sf
    FROM ordered
), tl AS (
    SELECT area_id, pos, d, regexp_replace(coalesce(sf, 'Unknown'), '^\s+|\s+$', '', 'g') AS st
    FROM filled WHERE d IS NOT NULL
), marked AS (
    SELECT *, lag(st) OVER (PARTITION BY area_id ORDER BY pos) AS prev FROM tl
), runs AS (
    SELECT area_id, d, st, lead(d) OVER (PARTITION BY area_id ORDER BY pos) AS nd
    FROM marked WHERE prev IS NULL OR prev <> st
), per AS (
    SELECT area_id, count(*) AS timeline_len, date_diff('day', min(d), max(d)) AS total_duration_days,
           sum(CASE WHEN st IN ('Greenland', 'Prior Construction') AND nd IS NOT NULL THEN date_diff('day', d, nd) ELSE 0 END) AS pre,
           sum(CASE WHEN st IN ('Land Cleared', 'Excavation') AND nd IS NOT NULL THEN date_diff('day', d, nd) ELSE 0 END) AS site_prep,
           sum(CASE WHEN st IN ('Materials Dumped', 'Materials Introduced') AND nd IS NOT NULL THEN date_diff('day', d, nd) ELSE 0 END) AS materials,
           sum(CASE WHEN st IN ('Construction Started', 'Construction Midway', 'Construction Done') AND nd IS NOT NULL THEN date_diff('day', d, nd) ELSE 0 END) AS construction,
           sum(CASE WHEN st = 'Operational' AND nd IS NOT NULL THEN date_diff('day', d, nd) ELSE 0 END) AS post
    FROM runs GROUP BY area_id
), chg AS (
    SELECT area_id, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> st) AS cf FROM marked GROUP BY area_id
)
SELECT p.area_id,
       coalesce(cf, 0)::INTEGER AS change_status_frequency,
       coalesce(timeline_len, 0)::INTEGER AS timeline_len,
       coalesce(total_duration_days, 0)::INTEGER AS total_duration_days,
       coalesce(pre, 0)::INTEGER AS phase_days_pre,
       coalesce(site_prep, 0)::INTEGER AS phase_days_site_prep,
       coalesce(materials, 0)::INTEGER AS phase_days_materials,
       coalesce(construction, 0)::INTEGER AS phase_days_construction,
       coalesce(post, 0)::INTEGER AS phase_days_post
FROM parcels p LEFT JOIN per USING (area_id) LEFT JOIN chg USING (area_id)
