-- Per raw image column of training areas: values that cleaning must fix, and any left after it.
SELECT 'img_red_mean_date1' AS column_name, count(*) FILTER (WHERE img_red_mean_date1 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_mean_date1))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_mean_date1))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_mean_date1) AND NOT isinf(img_red_mean_date1) AND abs(img_red_mean_date1) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_mean_date1 IS NULL OR isnan(img_red_mean_date1) OR isinf(img_red_mean_date1) THEN 0.0 ELSE least(greatest(img_red_mean_date1, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_mean_date1' AS column_name, count(*) FILTER (WHERE img_green_mean_date1 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_mean_date1))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_mean_date1))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_mean_date1) AND NOT isinf(img_green_mean_date1) AND abs(img_green_mean_date1) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_mean_date1 IS NULL OR isnan(img_green_mean_date1) OR isinf(img_green_mean_date1) THEN 0.0 ELSE least(greatest(img_green_mean_date1, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_mean_date1' AS column_name, count(*) FILTER (WHERE img_blue_mean_date1 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_mean_date1))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_mean_date1))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_mean_date1) AND NOT isinf(img_blue_mean_date1) AND abs(img_blue_mean_date1) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_mean_date1 IS NULL OR isnan(img_blue_mean_date1) OR isinf(img_blue_mean_date1) THEN 0.0 ELSE least(greatest(img_blue_mean_date1, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_std_date1' AS column_name, count(*) FILTER (WHERE img_red_std_date1 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_std_date1))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_std_date1))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_std_date1) AND NOT isinf(img_red_std_date1) AND abs(img_red_std_date1) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_std_date1 IS NULL OR isnan(img_red_std_date1) OR isinf(img_red_std_date1) THEN 0.0 ELSE least(greatest(img_red_std_date1, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_std_date1' AS column_name, count(*) FILTER (WHERE img_green_std_date1 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_std_date1))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_std_date1))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_std_date1) AND NOT isinf(img_green_std_date1) AND abs(img_green_std_date1) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_std_date1 IS NULL OR isnan(img_green_std_date1) OR isinf(img_green_std_date1) THEN 0.0 ELSE least(greatest(img_green_std_date1, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_std_date1' AS column_name, count(*) FILTER (WHERE img_blue_std_date1 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_std_date1))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_std_date1))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_std_date1) AND NOT isinf(img_blue_std_date1) AND abs(img_blue_std_date1) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_std_date1 IS NULL OR isnan(img_blue_std_date1) OR isinf(img_blue_std_date1) THEN 0.0 ELSE least(greatest(img_blue_std_date1, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_mean_date2' AS column_name, count(*) FILTER (WHERE img_red_mean_date2 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_mean_date2))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_mean_date2))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_mean_date2) AND NOT isinf(img_red_mean_date2) AND abs(img_red_mean_date2) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_mean_date2 IS NULL OR isnan(img_red_mean_date2) OR isinf(img_red_mean_date2) THEN 0.0 ELSE least(greatest(img_red_mean_date2, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_mean_date2' AS column_name, count(*) FILTER (WHERE img_green_mean_date2 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_mean_date2))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_mean_date2))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_mean_date2) AND NOT isinf(img_green_mean_date2) AND abs(img_green_mean_date2) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_mean_date2 IS NULL OR isnan(img_green_mean_date2) OR isinf(img_green_mean_date2) THEN 0.0 ELSE least(greatest(img_green_mean_date2, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_mean_date2' AS column_name, count(*) FILTER (WHERE img_blue_mean_date2 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_mean_date2))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_mean_date2))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_mean_date2) AND NOT isinf(img_blue_mean_date2) AND abs(img_blue_mean_date2) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_mean_date2 IS NULL OR isnan(img_blue_mean_date2) OR isinf(img_blue_mean_date2) THEN 0.0 ELSE least(greatest(img_blue_mean_date2, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_std_date2' AS column_name, count(*) FILTER (WHERE img_red_std_date2 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_std_date2))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_std_date2))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_std_date2) AND NOT isinf(img_red_std_date2) AND abs(img_red_std_date2) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_std_date2 IS NULL OR isnan(img_red_std_date2) OR isinf(img_red_std_date2) THEN 0.0 ELSE least(greatest(img_red_std_date2, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_std_date2' AS column_name, count(*) FILTER (WHERE img_green_std_date2 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_std_date2))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_std_date2))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_std_date2) AND NOT isinf(img_green_std_date2) AND abs(img_green_std_date2) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_std_date2 IS NULL OR isnan(img_green_std_date2) OR isinf(img_green_std_date2) THEN 0.0 ELSE least(greatest(img_green_std_date2, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_std_date2' AS column_name, count(*) FILTER (WHERE img_blue_std_date2 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_std_date2))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_std_date2))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_std_date2) AND NOT isinf(img_blue_std_date2) AND abs(img_blue_std_date2) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_std_date2 IS NULL OR isnan(img_blue_std_date2) OR isinf(img_blue_std_date2) THEN 0.0 ELSE least(greatest(img_blue_std_date2, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_mean_date3' AS column_name, count(*) FILTER (WHERE img_red_mean_date3 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_mean_date3))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_mean_date3))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_mean_date3) AND NOT isinf(img_red_mean_date3) AND abs(img_red_mean_date3) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_mean_date3 IS NULL OR isnan(img_red_mean_date3) OR isinf(img_red_mean_date3) THEN 0.0 ELSE least(greatest(img_red_mean_date3, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_mean_date3' AS column_name, count(*) FILTER (WHERE img_green_mean_date3 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_mean_date3))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_mean_date3))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_mean_date3) AND NOT isinf(img_green_mean_date3) AND abs(img_green_mean_date3) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_mean_date3 IS NULL OR isnan(img_green_mean_date3) OR isinf(img_green_mean_date3) THEN 0.0 ELSE least(greatest(img_green_mean_date3, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_mean_date3' AS column_name, count(*) FILTER (WHERE img_blue_mean_date3 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_mean_date3))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_mean_date3))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_mean_date3) AND NOT isinf(img_blue_mean_date3) AND abs(img_blue_mean_date3) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_mean_date3 IS NULL OR isnan(img_blue_mean_date3) OR isinf(img_blue_mean_date3) THEN 0.0 ELSE least(greatest(img_blue_mean_date3, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_std_date3' AS column_name, count(*) FILTER (WHERE img_red_std_date3 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_std_date3))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_std_date3))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_std_date3) AND NOT isinf(img_red_std_date3) AND abs(img_red_std_date3) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_std_date3 IS NULL OR isnan(img_red_std_date3) OR isinf(img_red_std_date3) THEN 0.0 ELSE least(greatest(img_red_std_date3, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_std_date3' AS column_name, count(*) FILTER (WHERE img_green_std_date3 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_std_date3))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_std_date3))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_std_date3) AND NOT isinf(img_green_std_date3) AND abs(img_green_std_date3) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_std_date3 IS NULL OR isnan(img_green_std_date3) OR isinf(img_green_std_date3) THEN 0.0 ELSE least(greatest(img_green_std_date3, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_std_date3' AS column_name, count(*) FILTER (WHERE img_blue_std_date3 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_std_date3))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_std_date3))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_std_date3) AND NOT isinf(img_blue_std_date3) AND abs(img_blue_std_date3) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_std_date3 IS NULL OR isnan(img_blue_std_date3) OR isinf(img_blue_std_date3) THEN 0.0 ELSE least(greatest(img_blue_std_date3, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_mean_date4' AS column_name, count(*) FILTER (WHERE img_red_mean_date4 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_mean_date4))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_mean_date4))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_mean_date4) AND NOT isinf(img_red_mean_date4) AND abs(img_red_mean_date4) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_mean_date4 IS NULL OR isnan(img_red_mean_date4) OR isinf(img_red_mean_date4) THEN 0.0 ELSE least(greatest(img_red_mean_date4, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_mean_date4' AS column_name, count(*) FILTER (WHERE img_green_mean_date4 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_mean_date4))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_mean_date4))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_mean_date4) AND NOT isinf(img_green_mean_date4) AND abs(img_green_mean_date4) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_mean_date4 IS NULL OR isnan(img_green_mean_date4) OR isinf(img_green_mean_date4) THEN 0.0 ELSE least(greatest(img_green_mean_date4, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_mean_date4' AS column_name, count(*) FILTER (WHERE img_blue_mean_date4 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_mean_date4))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_mean_date4))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_mean_date4) AND NOT isinf(img_blue_mean_date4) AND abs(img_blue_mean_date4) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_mean_date4 IS NULL OR isnan(img_blue_mean_date4) OR isinf(img_blue_mean_date4) THEN 0.0 ELSE least(greatest(img_blue_mean_date4, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_std_date4' AS column_name, count(*) FILTER (WHERE img_red_std_date4 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_std_date4))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_std_date4))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_std_date4) AND NOT isinf(img_red_std_date4) AND abs(img_red_std_date4) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_std_date4 IS NULL OR isnan(img_red_std_date4) OR isinf(img_red_std_date4) THEN 0.0 ELSE least(greatest(img_red_std_date4, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_std_date4' AS column_name, count(*) FILTER (WHERE img_green_std_date4 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_std_date4))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_std_date4))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_std_date4) AND NOT isinf(img_green_std_date4) AND abs(img_green_std_date4) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_std_date4 IS NULL OR isnan(img_green_std_date4) OR isinf(img_green_std_date4) THEN 0.0 ELSE least(greatest(img_green_std_date4, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_std_date4' AS column_name, count(*) FILTER (WHERE img_blue_std_date4 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_std_date4))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_std_date4))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_std_date4) AND NOT isinf(img_blue_std_date4) AND abs(img_blue_std_date4) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_std_date4 IS NULL OR isnan(img_blue_std_date4) OR isinf(img_blue_std_date4) THEN 0.0 ELSE least(greatest(img_blue_std_date4, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_mean_date5' AS column_name, count(*) FILTER (WHERE img_red_mean_date5 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_mean_date5))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_mean_date5))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_mean_date5) AND NOT isinf(img_red_mean_date5) AND abs(img_red_mean_date5) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_mean_date5 IS NULL OR isnan(img_red_mean_date5) OR isinf(img_red_mean_date5) THEN 0.0 ELSE least(greatest(img_red_mean_date5, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_mean_date5' AS column_name, count(*) FILTER (WHERE img_green_mean_date5 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_mean_date5))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_mean_date5))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_mean_date5) AND NOT isinf(img_green_mean_date5) AND abs(img_green_mean_date5) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_mean_date5 IS NULL OR isnan(img_green_mean_date5) OR isinf(img_green_mean_date5) THEN 0.0 ELSE least(greatest(img_green_mean_date5, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_mean_date5' AS column_name, count(*) FILTER (WHERE img_blue_mean_date5 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_mean_date5))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_mean_date5))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_mean_date5) AND NOT isinf(img_blue_mean_date5) AND abs(img_blue_mean_date5) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_mean_date5 IS NULL OR isnan(img_blue_mean_date5) OR isinf(img_blue_mean_date5) THEN 0.0 ELSE least(greatest(img_blue_mean_date5, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_red_std_date5' AS column_name, count(*) FILTER (WHERE img_red_std_date5 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_red_std_date5))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_red_std_date5))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_red_std_date5) AND NOT isinf(img_red_std_date5) AND abs(img_red_std_date5) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_red_std_date5 IS NULL OR isnan(img_red_std_date5) OR isinf(img_red_std_date5) THEN 0.0 ELSE least(greatest(img_red_std_date5, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_green_std_date5' AS column_name, count(*) FILTER (WHERE img_green_std_date5 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_green_std_date5))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_green_std_date5))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_green_std_date5) AND NOT isinf(img_green_std_date5) AND abs(img_green_std_date5) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_green_std_date5 IS NULL OR isnan(img_green_std_date5) OR isinf(img_green_std_date5) THEN 0.0 ELSE least(greatest(img_green_std_date5, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
UNION ALL
SELECT 'img_blue_std_date5' AS column_name, count(*) FILTER (WHERE img_blue_std_date5 IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(img_blue_std_date5))::BIGINT AS n_nan, count(*) FILTER (WHERE isinf(img_blue_std_date5))::BIGINT AS n_infinite,
       count(*) FILTER (WHERE NOT isnan(img_blue_std_date5) AND NOT isinf(img_blue_std_date5) AND abs(img_blue_std_date5) > 1e12)::BIGINT AS n_clipped,
       count(*) FILTER (WHERE NOT isfinite((CASE WHEN img_blue_std_date5 IS NULL OR isnan(img_blue_std_date5) OR isinf(img_blue_std_date5) THEN 0.0 ELSE least(greatest(img_blue_std_date5, -1e12), 1e12) END)))::BIGINT AS n_nonfinite_after
FROM parcels WHERE dataset = 'train'
