-- Missing, empty or non-finite geometry, with the number of bad vertices.
WITH v AS (
    SELECT area_id, geometry, flatten(flatten(geometry)) AS vs FROM parcels
)
SELECT area_id,
       geometry IS NULL OR len(vs) = 0 OR coalesce(list_bool_or(list_transform(vs, lambda p: p IS NULL OR p.x IS NULL
           OR p.y IS NULL OR isnan(p.x) OR isnan(p.y) OR isinf(p.x) OR isinf(p.y))), false) AS nonfinite,
       coalesce(len(list_filter(vs, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL OR isnan(p.x) OR isnan(p.y)
           OR isinf(p.x) OR isinf(p.y))), 0)::INTEGER AS n_bad_vertices
FROM v
