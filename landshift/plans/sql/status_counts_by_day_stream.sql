-- Current observations per observed day and trimmed status.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS rk
                   FROM site_observations) WHERE rk = 1
), d AS (
    SELECT obs_id, CASE WHEN regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                        THEN try_strptime(observed_on, '%d-%m-%Y')::DATE END AS observed_date,
           coalesce(regexp_replace(change_status, '^\s+|\s+$', '', 'g'), 'Unknown') AS status
    FROM cur
)
SELECT observed_date, status, count(*)::BIGINT AS n_obs FROM d WHERE observed_date IS NOT NULL GROUP BY 1, 2
