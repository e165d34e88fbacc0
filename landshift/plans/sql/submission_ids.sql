-- 0-based position of each kept test area in area_id order.
SELECT (row_number() OVER (ORDER BY area_id) - 1)::BIGINT AS Id, area_id
FROM parcels WHERE dataset = 'test' AND geometry IS NOT NULL AND len(flatten(flatten(geometry))) > 0
