-- Monthly mean brightness and excess green per area over rows with finite band means.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS rk
                   FROM site_observations) WHERE rk = 1
), d AS (
    SELECT area_id, img_red_mean AS r, img_green_mean AS g, img_blue_mean AS b,
           CASE WHEN regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(observed_on, '%d-%m-%Y')::DATE END AS observed_date
    FROM cur
), v AS (
    SELECT *, (r IS NOT NULL AND g IS NOT NULL AND b IS NOT NULL AND isfinite(r) AND isfinite(g) AND isfinite(b)) AS ok
    FROM d WHERE observed_date IS NOT NULL
)
SELECT area_id, date_trunc('month', observed_date)::DATE AS month, count(*)::BIGINT AS n_obs,
       count(*) FILTER (WHERE ok)::BIGINT AS n_valid,
       avg(CASE WHEN ok THEN 0.299 * r + 0.587 * g + 0.114 * b END)::DOUBLE AS mean_brightness,
       avg(CASE WHEN ok THEN 2 * g - r - b END)::DOUBLE AS mean_exg
FROM v GROUP BY 1, 2
