-- Per dataset: kept areas and those whose geometry becomes the point placeholder.
WITH v AS (
    SELECT dataset, flatten(flatten(geometry)) AS vs FROM parcels
    WHERE geometry IS NOT NULL AND len(flatten(flatten(geometry))) > 0
)
SELECT dataset, count(*)::BIGINT AS n_kept,
       count(*) FILTER (WHERE list_bool_or(list_transform(vs, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL
           OR isnan(p.x) OR isnan(p.y) OR isinf(p.x) OR isinf(p.y))))::BIGINT AS n_placeholders
FROM v GROUP BY dataset
