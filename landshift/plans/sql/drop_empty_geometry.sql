-- Areas whose geometry holds at least one vertex.
SELECT area_id, dataset FROM parcels
WHERE geometry IS NOT NULL AND len(flatten(flatten(geometry))) > 0
