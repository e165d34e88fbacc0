-- Each dated survey status with the feed's last observation of the area by that day.
WITH slots AS (
    SELECT area_id, s.*
    FROM parcels, unnest([{'slot': 0, 'text': date0, 'status': change_status_date0},
                          {'slot': 1, 'text': date1, 'status': change_status_date1},
                          {'slot': 2, 'text': date2, 'status': change_status_date2},
                          {'slot': 3, 'text': date3, 'status': change_status_date3},
                          {'slot': 4, 'text': date4, 'status': change_status_date4}]) AS t(s)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY d NULLS LAST, slot) - 1 AS pos
    FROM (SELECT *, CASE WHEN regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                         THEN try_strptime(text, '%d-%m-%Y')::DATE END AS d FROM slots)
), survey AS (
    SELECT area_id, pos, d AS obs_date, regexp_replace(coalesce(last_value(status IGNORE NULLS) OVER (
               PARTITION BY area_id ORDER BY pos), 'Unknown'), '^\s+|\s+$', '', 'g') AS status
    FROM ordered QUALIFY d IS NOT NULL
), feed AS (
    SELECT obs_id, area_id, received_at, try_strptime(observed_on, '%d-%m-%Y')::DATE AS feed_date,
           regexp_replace(coalesce(change_status, 'Unknown'), '^\s+|\s+$', '', 'g') AS feed_status
    FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS rk FROM site_observations)
    WHERE rk = 1 AND regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
), ranked AS (
    SELECT s.*, f.obs_id, f.feed_date, f.feed_status, row_number() OVER (
               PARTITION BY s.area_id, s.pos ORDER BY f.feed_date DESC NULLS LAST, f.received_at DESC, f.obs_id DESC) AS rk
    FROM survey s LEFT JOIN feed f ON f.area_id = s.area_id AND f.feed_date <= s.obs_date
)
SELECT area_id, pos::INTEGER AS pos, obs_date, status, obs_id AS feed_obs_id, feed_date, feed_status,
       (obs_date - feed_date)::INTEGER AS days_since,
       CASE WHEN status <> 'Unknown' AND feed_status <> 'Unknown' THEN status = feed_status END AS agrees
FROM ranked WHERE rk = 1
