-- One UTM zone per dataset from the centre of its total bounds.
WITH kept AS (
    SELECT area_id, dataset, geometry,
           list_bool_or(list_transform(flatten(flatten(geometry)), lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL
               OR isnan(p.x) OR isnan(p.y) OR isinf(p.x) OR isinf(p.y))) AS nonfinite
    FROM parcels WHERE geometry IS NOT NULL AND len(flatten(flatten(geometry))) > 0
), bounds AS (
    SELECT dataset,
           min(CASE WHEN nonfinite THEN 0.0 ELSE list_min(list_transform(flatten(flatten(geometry)), lambda p: p.x)) END) AS x0,
           max(CASE WHEN nonfinite THEN 0.0 ELSE list_max(list_transform(flatten(flatten(geometry)), lambda p: p.x)) END) AS x1,
           min(CASE WHEN nonfinite THEN 0.0 ELSE list_min(list_transform(flatten(flatten(geometry)), lambda p: p.y)) END) AS y0,
           max(CASE WHEN nonfinite THEN 0.0 ELSE list_max(list_transform(flatten(flatten(geometry)), lambda p: p.y)) END) AS y1
    FROM kept GROUP BY dataset
), zones AS (
    SELECT dataset, (x0 + x1) / 2 AS center_lon, (y0 + y1) / 2 AS center_lat,
           least(floor(((x0 + x1) / 2 + 180) / 6) + 1, 60)::INTEGER AS zone,
           CASE WHEN (y0 + y1) / 2 >= 0 THEN 'N' ELSE 'S' END AS hemisphere
    FROM bounds
)
SELECT dataset, center_lon, center_lat, zone, hemisphere,
       (CASE WHEN hemisphere = 'N' THEN 32600 ELSE 32700 END + zone)::INTEGER AS epsg
FROM zones
