-- Band statistics at chronological positions 1..5, 0 where absent.
WITH slots AS (
    SELECT area_id, s.*
    FROM parcels, unnest([{'slot': 0, 'date_text': date0, 'status': change_status_date0, 'red_mean': CASE WHEN isnan(img_red_mean_date1) THEN NULL ELSE img_red_mean_date1 END, 'green_mean': CASE WHEN isnan(img_green_mean_date1) THEN NULL ELSE img_green_mean_date1 END, 'blue_mean': CASE WHEN isnan(img_blue_mean_date1) THEN NULL ELSE img_blue_mean_date1 END, 'red_std': CASE WHEN isnan(img_red_std_date1) THEN NULL ELSE img_red_std_date1 END, 'green_std': CASE WHEN isnan(img_green_std_date1) THEN NULL ELSE img_green_std_date1 END, 'blue_std': CASE WHEN isnan(img_blue_std_date1) THEN NULL ELSE img_blue_std_date1 END},
                          {'slot': 1, 'date_text': date1, 'status': change_status_date1, 'red_mean': CASE WHEN isnan(img_red_mean_date2) THEN NULL ELSE img_red_mean_date2 END, 'green_mean': CASE WHEN isnan(img_green_mean_date2) THEN NULL ELSE img_green_mean_date2 END, 'blue_mean': CASE WHEN isnan(img_blue_mean_date2) THEN NULL ELSE img_blue_mean_date2 END, 'red_std': CASE WHEN isnan(img_red_std_date2) THEN NULL ELSE img_red_std_date2 END, 'green_std': CASE WHEN isnan(img_green_std_date2) THEN NULL ELSE img_green_std_date2 END, 'blue_std': CASE WHEN isnan(img_blue_std_date2) THEN NULL ELSE img_blue_std_date2 END},
                          {'slot': 2, 'date_text': date2, 'status': change_status_date2, 'red_mean': CASE WHEN isnan(img_red_mean_date3) THEN NULL ELSE img_red_mean_date3 END, 'green_mean': CASE WHEN isnan(img_green_mean_date3) THEN NULL ELSE img_green_mean_date3 END, 'blue_mean': CASE WHEN isnan(img_blue_mean_date3) THEN NULL ELSE img_blue_mean_date3 END, 'red_std': CASE WHEN isnan(img_red_std_date3) THEN NULL ELSE img_red_std_date3 END, 'green_std': CASE WHEN isnan(img_green_std_date3) THEN NULL ELSE img_green_std_date3 END, 'blue_std': CASE WHEN isnan(img_blue_std_date3) THEN NULL ELSE img_blue_std_date3 END},
                          {'slot': 3, 'date_text': date3, 'status': change_status_date3, 'red_mean': CASE WHEN isnan(img_red_mean_date4) THEN NULL ELSE img_red_mean_date4 END, 'green_mean': CASE WHEN isnan(img_green_mean_date4) THEN NULL ELSE img_green_mean_date4 END, 'blue_mean': CASE WHEN isnan(img_blue_mean_date4) THEN NULL ELSE img_blue_mean_date4 END, 'red_std': CASE WHEN isnan(img_red_std_date4) THEN NULL ELSE img_red_std_date4 END, 'green_std': CASE WHEN isnan(img_green_std_date4) THEN NULL ELSE img_green_std_date4 END, 'blue_std': CASE WHEN isnan(img_blue_std_date4) THEN NULL ELSE img_blue_std_date4 END},
                          {'slot': 4, 'date_text': date4, 'status': change_status_date4, 'red_mean': CASE WHEN isnan(img_red_mean_date5) THEN NULL ELSE img_red_mean_date5 END, 'green_mean': CASE WHEN isnan(img_green_mean_date5) THEN NULL ELSE img_green_mean_date5 END, 'blue_mean': CASE WHEN isnan(img_blue_mean_date5) THEN NULL ELSE img_blue_mean_date5 END, 'red_std': CASE WHEN isnan(img_red_std_date5) THEN NULL ELSE img_red_std_date5 END, 'green_std': CASE WHEN isnan(img_green_std_date5) THEN NULL ELSE img_green_std_date5 END, 'blue_std': CASE WHEN isnan(img_blue_std_date5) THEN NULL ELSE img_blue_std_date5 END}]) AS t(s)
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
    SELECT area_id, pos, slot, d, coalesce(sf, 'Unknown') AS raw,
           regexp_replace(coalesce(sf, 'Unknown'), '^\s+|\s+$', '', 'g') AS st,
           coalesce(red_mean, 0) AS red_mean, coalesce(green_mean, 0) AS green_mean, coalesce(blue_mean, 0) AS blue_mean, coalesce(red_std, 0) AS red_std, coalesce(green_std, 0) AS green_std, coalesce(blue_std, 0) AS blue_std
    FROM filled WHERE d IS NOT NULL
), marked AS (
    SELECT *, lag(st) OVER (PARTITION BY area_id ORDER BY pos) AS prev,
           CASE WHEN lag(st) OVER (PARTITION BY area_id ORDER BY pos) IS NULL
                  OR lag(st) OVER (PARTITION BY area_id ORDER BY pos) <> st THEN 1 ELSE 0 END AS is_start
    FROM tl
), runs AS (
    SELECT area_id, d, st, pos, row_number() OVER (PARTITION BY area_id ORDER BY pos) - 1 AS run_no,
           lead(d) OVER (PARTITION BY area_id ORDER BY pos) AS nd,
           coalesce(lead(pos) OVER (PARTITION BY area_id ORDER BY pos),
                    (SELECT count(*) FROM tl t2 WHERE t2.area_id = marked.area_id)) - pos AS n_obs
    FROM marked WHERE is_start = 1
)
SELECT p.area_id, coalesce(max(red_mean) FILTER (WHERE pos = 0), 0)::DOUBLE AS img_red_mean_t1,
       coalesce(max(green_mean) FILTER (WHERE pos = 0), 0)::DOUBLE AS img_green_mean_t1,
       coalesce(max(blue_mean) FILTER (WHERE pos = 0), 0)::DOUBLE AS img_blue_mean_t1,
       coalesce(max(red_std) FILTER (WHERE pos = 0), 0)::DOUBLE AS img_red_std_t1,
       coalesce(max(green_std) FILTER (WHERE pos = 0), 0)::DOUBLE AS img_green_std_t1,
       coalesce(max(blue_std) FILTER (WHERE pos = 0), 0)::DOUBLE AS img_blue_std_t1,
       coalesce(max(red_mean) FILTER (WHERE pos = 1), 0)::DOUBLE AS img_red_mean_t2,
       coalesce(max(green_mean) FILTER (WHERE pos = 1), 0)::DOUBLE AS img_green_mean_t2,
       coalesce(max(blue_mean) FILTER (WHERE pos = 1), 0)::DOUBLE AS img_blue_mean_t2,
       coalesce(max(red_std) FILTER (WHERE pos = 1), 0)::DOUBLE AS img_red_std_t2,
       coalesce(max(green_std) FILTER (WHERE pos = 1), 0)::DOUBLE AS img_green_std_t2,
       coalesce(max(blue_std) FILTER (WHERE pos = 1), 0)::DOUBLE AS img_blue_std_t2,
       coalesce(max(red_mean) FILTER (WHERE pos = 2), 0)::DOUBLE AS img_red_mean_t3,
       coalesce(max(green_mean) FILTER (WHERE pos = 2), 0)::DOUBLE AS img_green_mean_t3,
       coalesce(max(blue_mean) FILTER (WHERE pos = 2), 0)::DOUBLE AS img_blue_mean_t3,
       coalesce(max(red_std) FILTER (WHERE pos = 2), 0)::DOUBLE AS img_red_std_t3,
       coalesce(max(green_std) FILTER (WHERE pos = 2), 0)::DOUBLE AS img_green_std_t3,
       coalesce(max(blue_std) FILTER (WHERE pos = 2), 0)::DOUBLE AS img_blue_std_t3,
       coalesce(max(red_mean) FILTER (WHERE pos = 3), 0)::DOUBLE AS img_red_mean_t4,
       coalesce(max(green_mean) FILTER (WHERE pos = 3), 0)::DOUBLE AS img_green_mean_t4,
       coalesce(max(blue_mean) FILTER (WHERE pos = 3), 0)::DOUBLE AS img_blue_mean_t4,
       coalesce(max(red_std) FILTER (WHERE pos = 3), 0)::DOUBLE AS img_red_std_t4,
       coalesce(max(green_std) FILTER (WHERE pos = 3), 0)::DOUBLE AS img_green_std_t4,
       coalesce(max(blue_std) FILTER (WHERE pos = 3), 0)::DOUBLE AS img_blue_std_t4,
       coalesce(max(red_mean) FILTER (WHERE pos = 4), 0)::DOUBLE AS img_red_mean_t5,
       coalesce(max(green_mean) FILTER (WHERE pos = 4), 0)::DOUBLE AS img_green_mean_t5,
       coalesce(max(blue_mean) FILTER (WHERE pos = 4), 0)::DOUBLE AS img_blue_mean_t5,
       coalesce(max(red_std) FILTER (WHERE pos = 4), 0)::DOUBLE AS img_red_std_t5,
       coalesce(max(green_std) FILTER (WHERE pos = 4), 0)::DOUBLE AS img_green_std_t5,
       coalesce(max(blue_std) FILTER (WHERE pos = 4), 0)::DOUBLE AS img_blue_std_t5
FROM parcels p LEFT JOIN tl USING (area_id) GROUP BY p.area_id
