-- Densest urban tag; unlisted tags and no tags count 1.
WITH s AS (
    SELECT area_id, regexp_replace(urban_type, '^\s+|\s+$', '', 'g') AS ut FROM parcels
), tags AS (
    SELECT area_id, CASE WHEN ut IS NULL THEN []
                         WHEN ut = 'N,A' THEN ['N,A']
                         ELSE list_filter(list_transform(string_split(ut, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END AS t
    FROM s
)
SELECT area_id,
       coalesce(list_max(list_transform(t, lambda x: CASE x WHEN 'Rural' THEN 0 WHEN 'N,A' THEN 1 WHEN 'Urban Slum' THEN 2
                                                       WHEN 'Sparse Urban' THEN 3 WHEN 'Dense Urban' THEN 4
                                                       WHEN 'Industrial' THEN 4 ELSE 1 END)), 1)::INTEGER AS urban_density_score
FROM tags
