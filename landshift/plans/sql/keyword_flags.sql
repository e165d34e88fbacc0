-- Case-sensitive substring flags on the raw tag strings.
SELECT area_id,
       (coalesce(contains(geography_type, 'River') OR contains(geography_type, 'Lakes')
                 OR contains(geography_type, 'Coastal'), false))::INTEGER AS has_water,
       (coalesce(contains(geography_type, 'Dense Forest'), false))::INTEGER AS has_dense_forest,
       (coalesce(contains(geography_type, 'Farms'), false))::INTEGER AS has_farms,
       (coalesce(contains(urban_type, 'Rural'), false))::INTEGER AS is_rural
FROM parcels
