-- Coordinate-system code of each area, WGS84 when none is declared.
SELECT area_id, coalesce(srid, 4326)::INTEGER AS srid, coalesce(srid, 4326) = 4326 AS supported FROM parcels
