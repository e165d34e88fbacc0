-- Per dataset: geometry, date and label faults.
WITH a AS (
    SELECT *, [date0, date1, date2, date3, date4] AS ds FROM parcels
), b AS (
    SELECT *, list_transform(ds, lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                                           THEN try_strptime(x, '%d-%m-%Y') END) AS ps,
           list_transform(flatten(flatten(geometry)), lambda v: v.x IS NULL OR v.y IS NULL OR isnan(v.x) OR isnan(v.y)
                                                        OR isinf(v.x) OR isinf(v.y)) AS bad
    FROM a
)
SELECT dataset, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE geometry IS NULL)::BIGINT AS null_geometry,
       count(*) FILTER (WHERE geometry IS NOT NULL AND len(flatten(flatten(geometry))) = 0)::BIGINT AS empty_geometry,
       count(*) FILTER (WHERE len(flatten(flatten(geometry))) > 0 AND list_bool_or(bad))::BIGINT AS nonfinite_geometry,
       sum(len(list_filter(list_zip(ds, ps), lambda z: z[1] IS NOT NULL AND z[2] IS NULL)))::BIGINT AS bad_dates,
       sum(len(list_filter(ds, lambda x: x IS NULL)))::BIGINT AS null_dates,
       count(*) FILTER (WHERE len(list_filter(ps, lambda x: x IS NOT NULL)) = 0)::BIGINT AS undated_areas,
       count(*) FILTER (WHERE change_type IS NOT NULL AND change_type NOT IN
                        ('Demolition', 'Road', 'Residential', 'Commercial', 'Industrial', 'Mega Projects'))::BIGINT AS unknown_labels,
       count(*) FILTER (WHERE change_type IS NULL)::BIGINT AS null_labels
FROM b GROUP BY dataset
