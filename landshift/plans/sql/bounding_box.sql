-- Axis-aligned extent in metres of each kept area; 0 for non-finite areas.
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
), parts AS (
    SELECT k.area_id, k.dataset, z.zone, z.hemisphere, u.part - 1 AS part, u.rings
    FROM kept k JOIN zones z USING (dataset),
         unnest(list_transform(k.geometry, lambda r, i: {'part': i, 'rings': r})) AS t(u)
    WHERE NOT k.nonfinite
), rings AS (
    SELECT area_id, zone, hemisphere, part, u.ring - 1 AS ring, u.verts
    FROM parts, unnest(list_transform(rings, lambda v, i: {'ring': i, 'verts': v})) AS t(u)
), verts AS (
    SELECT area_id, zone, hemisphere, part, ring, u.pos - 1 AS pos, u.v.x AS lon, u.v.y AS lat
    FROM rings, unnest(list_transform(verts, lambda v, i: {'pos': i, 'v': v})) AS t(u)
), conf AS (
    SELECT *, atan2(sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))),
                    cos(radians(lon - (6 * zone - 183)))) AS xi,
           atanh(sin(radians(lon - (6 * zone - 183)))
                 / sqrt(1 + pow(sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))), 2))) AS eta
    FROM verts
), proj AS (
    SELECT area_id, part, ring, pos,
           500000.0 + 6364902.166165086 * (eta + 0.0008377318206303529 * cos(2.0 * xi) * sinh(2.0 * eta) + 7.608527714248998e-07 * cos(4.0 * xi) * sinh(4.0 * eta) + 1.1976380015605232e-09 * cos(6.0 * xi) * sinh(6.0 * eta) + 2.4433761945220637e-12 * cos(8.0 * xi) * sinh(8.0 * eta)) AS x,
           CASE WHEN hemisphere = 'S' THEN 10000000.0 ELSE 0.0 END
             + 6364902.166165086 * (xi + 0.0008377318206303529 * sin(2.0 * xi) * cosh(2.0 * eta) + 7.608527714248998e-07 * sin(4.0 * xi) * cosh(4.0 * eta) + 1.1976380015605232e-09 * sin(6.0 * xi) * cosh(6.0 * eta) + 2.4433761945220637e-12 * sin(8.0 * xi) * cosh(8.0 * eta)) AS y
    FROM conf
)
SELECT k.area_id, coalesce(max(p.y) - min(p.y), 0.0)::DOUBLE AS bbox_height, coalesce(max(p.x) - min(p.x), 0.0)::DOUBLE AS bbox_width
FROM kept k LEFT JOIN proj p USING (area_id) GROUP BY k.area_id
