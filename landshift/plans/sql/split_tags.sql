-- Tag lists of the urban and geography strings; N,A stays one tag.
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
SELECT area_id, urban_tags, geo_tags FROM t
