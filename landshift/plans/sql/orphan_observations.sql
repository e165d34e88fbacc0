-- Feed areas with no parcels row, with their volume and receive range.
SELECT area_id, count(DISTINCT obs_id)::BIGINT AS n_obs, count(*)::BIGINT AS n_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM site_observations WHERE area_id NOT IN (SELECT area_id FROM parcels)
GROUP BY area_id
