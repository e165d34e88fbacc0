-- Raw statuses that are not exactly listed, with counts and their trimmed form.
WITH v AS (
    SELECT dataset, unnest([change_status_date0, change_status_date1, change_status_date2, change_status_date3,
                            change_status_date4]) AS raw_status
    FROM parcels
), listed AS (
    SELECT ['Greenland', 'Land Cleared', 'Prior Construction', 'Excavation', 'Materials Dumped',
            'Materials Introduced', 'Construction Started', 'Construction Midway', 'Construction Done',
            'Operational'] AS l
)
SELECT dataset, raw_status, count(*)::BIGINT AS n_values,
       regexp_replace(raw_status, '^\s+|\s+$', '', 'g') AS trimmed,
       list_contains((SELECT l FROM listed), regexp_replace(raw_status, '^\s+|\s+$', '', 'g')) AS matches_after_trim
FROM v WHERE raw_status IS NOT NULL AND NOT list_contains((SELECT l FROM listed), raw_status)
GROUP BY 1, 2
