-- Rows and distinct observations per UTC receive day and normalised provider.
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day,
       lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source,
       count(*)::BIGINT AS n_rows, count(DISTINCT obs_id)::BIGINT AS n_distinct_obs
FROM site_observations GROUP BY 1, 2
