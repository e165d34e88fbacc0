-- Class number of each training area's class name; exact matches only.
SELECT area_id, change_type,
       (CASE change_type WHEN 'Demolition' THEN 0 WHEN 'Road' THEN 1 WHEN 'Residential' THEN 2
                         WHEN 'Commercial' THEN 3 WHEN 'Industrial' THEN 4 WHEN 'Mega Projects' THEN 5 END)::INTEGER
           AS target_change_type
FROM parcels WHERE dataset = 'train'
