-- Every started site against all its later observations.
WITH cur AS (
    SELECT * FROM site_observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) = 1
), o AS (
    SELECT area_id, obs_id, try_strptime(observed_on, '%d-%m-%Y')::DATE AS d,
           regexp_replace(change_status, '^\s+|\s+$', '', 'g') AS st
    FROM cur WHERE regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
), started AS (
    SELECT area_id, d AS d0, obs_id AS id0 FROM o WHERE st = 'Construction Started' AND d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY d, obs_id) = 1
), spans AS (
    SELECT area_id, d0, min(d) FILTER (WHERE st IN ('Construction Done', 'Operational') AND (d, obs_id) > (d0, id0)) AS done, max(d) AS last
    FROM started JOIN o USING (area_id) GROUP BY area_id, d0
), t AS (
    SELECT date_diff('day', d0, coalesce(done, last)) AS days, done IS NOT NULL AS finished FROM spans
), rows AS (
    SELECT a.days, (SELECT count(*) FROM t b WHERE b.days >= a.days) AS n_at_risk, count(*) AS n_done
    FROM t a WHERE finished GROUP BY a.days
)
SELECT days::INTEGER AS days, n_at_risk, n_done,
       1 - product(1 - n_done / n_at_risk) OVER (ORDER BY days) AS share_done
FROM rows
