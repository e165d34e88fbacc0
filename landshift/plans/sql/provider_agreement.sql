WITH cur AS (
    SELECT * FROM site_observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) = 1
), o AS (
    SELECT area_id, obs_id, received_at, try_strptime(observed_on, '%d-%m-%Y')::DATE AS d,
           regexp_replace(change_status, '^\s+|\s+$', '', 'g') AS st, lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source
    FROM cur WHERE regexp_full_match(observed_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND change_status IS NOT NULL
), r AS (
    SELECT * FROM o WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, d, source ORDER BY received_at DESC, obs_id DESC) = 1
), p AS (
    SELECT a.source AS source_a, b.source AS source_b, a.st AS sa, b.st AS sb
    FROM r a JOIN r b ON a.area_id = b.area_id AND a.d = b.d AND a.source < b.source
), n AS (
    SELECT source_a, source_b, count(*) AS n_common, count(*) FILTER (WHERE sa = sb) AS n_agree FROM p GROUP BY ALL
), e AS (
    SELECT source_a, source_b, sum(x * y)::DOUBLE AS xy
    FROM (SELECT source_a, source_b, sa AS s, count(*) AS x FROM p GROUP BY ALL)
    JOIN (SELECT source_a, source_b, sb AS s, count(*) AS y FROM p GROUP BY ALL) USING (source_a, source_b, s) GROUP BY ALL
)
SELECT source_a, source_b, n_common, n_agree, n_agree / n_common AS agreement,
       CASE WHEN coalesce(xy, 0) < n_common * n_common
            THEN (n_agree / n_common - coalesce(xy, 0) / (n_common * n_common)) / (1 - coalesce(xy, 0) / (n_common * n_common)) END AS kappa
FROM n LEFT JOIN e USING (source_a, source_b)
