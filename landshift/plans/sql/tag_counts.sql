-- Number of tags per string; null and the N,A marker count zero.
WITH s AS (
    SELECT area_id, urban_type AS u, geography_type AS g,
           regexp_replace(urban_type, '^\s+|\s+$', '', 'g') AS ut,
           regexp_replace(geography_type, '^\s+|\s+$', '', 'g') AS gt
    FROM parcels
)
SELECT area_id,
       (CASE WHEN u IS NULL OR ut = 'N,A' THEN 0
             ELSE len(list_filter(list_transform(string_split(ut, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) END)::INTEGER AS n_urban_tags,
       (CASE WHEN g IS NULL OR gt = 'N,A' THEN 0
             ELSE len(list_filter(list_transform(string_split(gt, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) END)::INTEGER AS n_geo_tags
FROM s
