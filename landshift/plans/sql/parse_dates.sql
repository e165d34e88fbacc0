-- Each slot's date text and its day-month-year date; anything else is null.
WITH slots AS (
    SELECT area_id, s.slot, s.date_text
    FROM parcels, unnest([{'slot': 0, 'date_text': date0}, {'slot': 1, 'date_text': date1},
                          {'slot': 2, 'date_text': date2}, {'slot': 3, 'date_text': date3},
                          {'slot': 4, 'date_text': date4}]) AS t(s)
)
SELECT area_id, slot::INTEGER AS slot, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS obs_date
FROM slots
