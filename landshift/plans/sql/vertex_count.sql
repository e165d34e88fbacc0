-- Exterior positions after closing, plus three per self-crossing (each crossing closes one more piece).
WITH kept AS (
    SELECT area_id, dataset, geometry,
           list_bool_or(list_transform(flatten(flatten(geometry)), lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL
               OR isnan(p.x) OR isnan(p.y) OR isinf(p.x) OR isinf(p.y))) AS nonfinite
    FROM parcels WHERE geometry IS NOT NULL AND len(flatten(flatten(geometry))) > 0
), parts AS (
    SELECT k.area_id, u.part, u.rings FROM kept k,
         unnest(list_transform(k.geometry, lambda r, i: {'part': i, 'rings': r})) AS t(u)
    WHERE NOT k.nonfinite
), rings AS (
    SELECT area_id, part, u.ring, CASE WHEN len(u.verts) > 0 AND u.verts[1] IS DISTINCT FROM u.verts[len(u.verts)]
                                       THEN list_append(u.verts, u.verts[1]) ELSE u.verts END AS pts
    FROM parts, unnest(list_transform(rings, lambda v, i: {'ring': i, 'verts': v})) AS t(u)
    WHERE len(u.verts) > 0
), segs AS (
    SELECT area_id, part, ring, len(pts) - 1 AS n, u.i, pts[u.i].x AS ax, pts[u.i].y AS ay,
           pts[u.i + 1].x AS bx, pts[u.i + 1].y AS by
    FROM rings, unnest(list_transform(range(1, len(pts)), lambda i: {'i': i})) AS t(u)
), crossings AS (
    SELECT s.area_id, s.part, s.ring, count(*) AS k
    FROM segs s JOIN segs t ON s.area_id = t.area_id AND s.part = t.part AND s.ring = t.ring
         AND t.i > s.i + 1 AND NOT (s.i = 1 AND t.i = s.n)
    WHERE ((t.bx - t.ax) * (s.ay - t.ay) - (t.by - t.ay) * (s.ax - t.ax))
        * ((t.bx - t.ax) * (s.by - t.ay) - (t.by - t.ay) * (s.bx - t.ax)) < 0
      AND ((s.bx - s.ax) * (t.ay - s.ay) - (s.by - s.ay) * (t.ax - s.ax))
        * ((s.bx - s.ax) * (t.by - s.ay) - (s.by - s.ay) * (t.bx - s.ax)) < 0
    GROUP BY 1, 2, 3
), exteriors AS (
    SELECT r.area_id, len(r.pts) + 3 * coalesce(c.k, 0) AS positions
    FROM rings r LEFT JOIN crossings c USING (area_id, part, ring) WHERE r.ring = 1
)
SELECT k.area_id, coalesce(sum(e.positions), 0)::INTEGER AS num_vertices
FROM kept k LEFT JOIN exteriors e USING (area_id) GROUP BY k.area_id
