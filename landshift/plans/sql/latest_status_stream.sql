-- Each area's most recent dated current observation and its count of dated observations.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS rk
                   FROM site_observations) WHERE rk = 1
), d AS (
    SELECT obs_id, area_id, received_at,
           CASE WHEN regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(observed_on, '%d-%m-%Y')::DATE END AS observed_date,
           coalesce(regexp_replace(change_status, '^\s+|\s+$', '', 'g'), 'Unknown') AS status
    FROM cur
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY observed_date DESC, received_at DESC, obs_id DESC) AS rk,
           count(*) OVER (PARTITION BY area_id) AS n_obs
    FROM d WHERE observed_date IS NOT NULL
)
SELECT area_id, observed_date, status, obs_id, n_obs::BIGINT AS n_obs FROM ranked WHERE rk = 1
