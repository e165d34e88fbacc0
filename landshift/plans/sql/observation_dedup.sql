-- The latest received row of each observation id, with its number of feed rows.
SELECT obs_id, area_id, observed_on, change_status, img_red_mean, img_green_mean, img_blue_mean, img_red_std,
       img_green_std, img_blue_std, source, received_at, n_copies::INTEGER AS n_copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS rk,
           count(*) OVER (PARTITION BY obs_id) AS n_copies
    FROM site_observations)
WHERE rk = 1
