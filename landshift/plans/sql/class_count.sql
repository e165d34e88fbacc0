-- Classes from the largest training label, with labelled and unlabelled counts.
WITH t AS (
    SELECT CASE change_type WHEN 'Demolition' THEN 0 WHEN 'Road' THEN 1 WHEN 'Residential' THEN 2
                            WHEN 'Commercial' THEN 3 WHEN 'Industrial' THEN 4 WHEN 'Mega Projects' THEN 5 END AS y
    FROM parcels WHERE dataset = 'train'
)
SELECT coalesce(max(y) + 1, 0)::INTEGER AS n_classes, count(y)::BIGINT AS labelled_rows,
       count(*) FILTER (WHERE y IS NULL)::BIGINT AS null_label_rows
FROM t
