-- Density, tag counts, keyword flags and tag one-hots of every area.
WITH s AS (
    SELECT area_id, urban_type, geography_type,
           regexp_replace(urban_type, '^\s+|\s+$', '', 'g') AS ut,
           regexp_replace(geography_type, '^\s+|\s+$', '', 'g') AS gt
    FROM parcels
), t AS (
    SELECT *, CASE WHEN ut IS NULL THEN [] WHEN ut = 'N,A' THEN ['N,A']
                   ELSE list_filter(list_transform(string_split(ut, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END AS urban_tags,
              CASE WHEN gt IS NULL THEN [] WHEN gt = 'N,A' THEN ['N,A']
                   ELSE list_filter(list_transform(string_split(gt, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END AS geo_tags
    FROM s
)
SELECT area_id, coalesce(list_max(list_transform(urban_tags, lambda x: CASE x WHEN 'Rural' THEN 0 WHEN 'N,A' THEN 1 WHEN 'Urban Slum' THEN 2 WHEN 'Sparse Urban' THEN 3 WHEN 'Dense Urban' THEN 4 WHEN 'Industrial' THEN 4 ELSE 1 END)), 1)::INTEGER AS urban_density_score,
       (CASE WHEN urban_type IS NULL OR ut = 'N,A' THEN 0 ELSE len(urban_tags) END)::INTEGER AS n_urban_tags,
       (CASE WHEN geography_type IS NULL OR gt = 'N,A' THEN 0 ELSE len(geo_tags) END)::INTEGER AS n_geo_tags,
       (coalesce(contains(geography_type, 'River') OR contains(geography_type, 'Lakes') OR contains(geography_type, 'Coastal'), false))::INTEGER AS has_water,
       (coalesce(contains(geography_type, 'Dense Forest'), false))::INTEGER AS has_dense_forest,
       (coalesce(contains(geography_type, 'Farms'), false))::INTEGER AS has_farms,
       (coalesce(contains(urban_type, 'Rural'), false))::INTEGER AS is_rural,
       list_contains(urban_tags, 'Dense Urban')::INTEGER AS urban_Dense_Urban,
       list_contains(urban_tags, 'Sparse Urban')::INTEGER AS urban_Sparse_Urban,
       list_contains(urban_tags, 'Industrial')::INTEGER AS urban_Industrial,
       list_contains(urban_tags, 'Rural')::INTEGER AS urban_Rural,
       list_contains(urban_tags, 'Urban Slum')::INTEGER AS urban_Urban_Slum,
       list_contains(geo_tags, 'Sparse Forest')::INTEGER AS geo_Sparse_Forest,
       list_contains(geo_tags, 'Grass Land')::INTEGER AS geo_Grass_Land,
       list_contains(geo_tags, 'Dense Forest')::INTEGER AS geo_Dense_Forest,
       list_contains(geo_tags, 'Farms')::INTEGER AS geo_Farms,
       list_contains(geo_tags, 'Barren Land')::INTEGER AS geo_Barren_Land,
       list_contains(geo_tags, 'Lakes')::INTEGER AS geo_Lakes,
       list_contains(geo_tags, 'River')::INTEGER AS geo_River,
       list_contains(geo_tags, 'Coastal')::INTEGER AS geo_Coastal,
       list_contains(geo_tags, 'Desert')::INTEGER AS geo_Desert,
       list_contains(geo_tags, 'Hills')::INTEGER AS geo_Hills,
       list_contains(geo_tags, 'Snow')::INTEGER AS geo_Snow
FROM t
