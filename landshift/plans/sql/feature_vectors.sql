-- The cleaned raw image columns as one single-precision list per area.
SELECT area_id, [(CASE WHEN img_red_mean_date1 IS NULL OR isnan(img_red_mean_date1) OR isinf(img_red_mean_date1) THEN 0.0 ELSE least(greatest(img_red_mean_date1, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_mean_date1 IS NULL OR isnan(img_green_mean_date1) OR isinf(img_green_mean_date1) THEN 0.0 ELSE least(greatest(img_green_mean_date1, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_mean_date1 IS NULL OR isnan(img_blue_mean_date1) OR isinf(img_blue_mean_date1) THEN 0.0 ELSE least(greatest(img_blue_mean_date1, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_std_date1 IS NULL OR isnan(img_red_std_date1) OR isinf(img_red_std_date1) THEN 0.0 ELSE least(greatest(img_red_std_date1, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_std_date1 IS NULL OR isnan(img_green_std_date1) OR isinf(img_green_std_date1) THEN 0.0 ELSE least(greatest(img_green_std_date1, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_std_date1 IS NULL OR isnan(img_blue_std_date1) OR isinf(img_blue_std_date1) THEN 0.0 ELSE least(greatest(img_blue_std_date1, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_mean_date2 IS NULL OR isnan(img_red_mean_date2) OR isinf(img_red_mean_date2) THEN 0.0 ELSE least(greatest(img_red_mean_date2, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_mean_date2 IS NULL OR isnan(img_green_mean_date2) OR isinf(img_green_mean_date2) THEN 0.0 ELSE least(greatest(img_green_mean_date2, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_mean_date2 IS NULL OR isnan(img_blue_mean_date2) OR isinf(img_blue_mean_date2) THEN 0.0 ELSE least(greatest(img_blue_mean_date2, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_std_date2 IS NULL OR isnan(img_red_std_date2) OR isinf(img_red_std_date2) THEN 0.0 ELSE least(greatest(img_red_std_date2, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_std_date2 IS NULL OR isnan(img_green_std_date2) OR isinf(img_green_std_date2) THEN 0.0 ELSE least(greatest(img_green_std_date2, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_std_date2 IS NULL OR isnan(img_blue_std_date2) OR isinf(img_blue_std_date2) THEN 0.0 ELSE least(greatest(img_blue_std_date2, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_mean_date3 IS NULL OR isnan(img_red_mean_date3) OR isinf(img_red_mean_date3) THEN 0.0 ELSE least(greatest(img_red_mean_date3, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_mean_date3 IS NULL OR isnan(img_green_mean_date3) OR isinf(img_green_mean_date3) THEN 0.0 ELSE least(greatest(img_green_mean_date3, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_mean_date3 IS NULL OR isnan(img_blue_mean_date3) OR isinf(img_blue_mean_date3) THEN 0.0 ELSE least(greatest(img_blue_mean_date3, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_std_date3 IS NULL OR isnan(img_red_std_date3) OR isinf(img_red_std_date3) THEN 0.0 ELSE least(greatest(img_red_std_date3, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_std_date3 IS NULL OR isnan(img_green_std_date3) OR isinf(img_green_std_date3) THEN 0.0 ELSE least(greatest(img_green_std_date3, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_std_date3 IS NULL OR isnan(img_blue_std_date3) OR isinf(img_blue_std_date3) THEN 0.0 ELSE least(greatest(img_blue_std_date3, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_mean_date4 IS NULL OR isnan(img_red_mean_date4) OR isinf(img_red_mean_date4) THEN 0.0 ELSE least(greatest(img_red_mean_date4, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_mean_date4 IS NULL OR isnan(img_green_mean_date4) OR isinf(img_green_mean_date4) THEN 0.0 ELSE least(greatest(img_green_mean_date4, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_mean_date4 IS NULL OR isnan(img_blue_mean_date4) OR isinf(img_blue_mean_date4) THEN 0.0 ELSE least(greatest(img_blue_mean_date4, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_std_date4 IS NULL OR isnan(img_red_std_date4) OR isinf(img_red_std_date4) THEN 0.0 ELSE least(greatest(img_red_std_date4, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_std_date4 IS NULL OR isnan(img_green_std_date4) OR isinf(img_green_std_date4) THEN 0.0 ELSE least(greatest(img_green_std_date4, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_std_date4 IS NULL OR isnan(img_blue_std_date4) OR isinf(img_blue_std_date4) THEN 0.0 ELSE least(greatest(img_blue_std_date4, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_mean_date5 IS NULL OR isnan(img_red_mean_date5) OR isinf(img_red_mean_date5) THEN 0.0 ELSE least(greatest(img_red_mean_date5, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_mean_date5 IS NULL OR isnan(img_green_mean_date5) OR isinf(img_green_mean_date5) THEN 0.0 ELSE least(greatest(img_green_mean_date5, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_mean_date5 IS NULL OR isnan(img_blue_mean_date5) OR isinf(img_blue_mean_date5) THEN 0.0 ELSE least(greatest(img_blue_mean_date5, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_red_std_date5 IS NULL OR isnan(img_red_std_date5) OR isinf(img_red_std_date5) THEN 0.0 ELSE least(greatest(img_red_std_date5, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_green_std_date5 IS NULL OR isnan(img_green_std_date5) OR isinf(img_green_std_date5) THEN 0.0 ELSE least(greatest(img_green_std_date5, -1e12), 1e12) END)::FLOAT, (CASE WHEN img_blue_std_date5 IS NULL OR isnan(img_blue_std_date5) OR isinf(img_blue_std_date5) THEN 0.0 ELSE least(greatest(img_blue_std_date5, -1e12), 1e12) END)::FLOAT] AS features
FROM parcels
