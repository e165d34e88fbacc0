-- Training areas whose label differs from the class with the highest mean score over their runs.
WITH latest AS (
    SELECT area_id, scores FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, area_id ORDER BY scored_at DESC, pred_id DESC) AS rk
        FROM cv_predictions)
    WHERE rk = 1
), usable AS (
    SELECT area_id, scores, list_position(scores, list_max(scores)) - 1 AS prediction
    FROM latest WHERE list_max(scores) IS NOT NULL
), means AS (
    SELECT area_id, k, round(avg(scores[k + 1]), 6) AS mean
    FROM usable, range(6) AS classes(k) GROUP BY area_id, k
), suggested AS (
    SELECT area_id, k AS suggested_class, mean AS best
    FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY mean DESC NULLS LAST, k) AS rk FROM means)
    WHERE rk = 1
), labels AS (
    SELECT area_id, change_type,
           list_position(['Demolition', 'Road', 'Residential', 'Commercial', 'Industrial', 'Mega Projects'],
                         change_type) - 1 AS target
    FROM parcels WHERE dataset = 'train'
)
SELECT l.area_id, l.change_type, l.target::INTEGER AS target_change_type,
       s.suggested_class::INTEGER AS suggested_class,
       (SELECT count(*) FROM usable u WHERE u.area_id = l.area_id)::INTEGER AS n_runs,
       (SELECT count(*) FROM usable u
        WHERE u.area_id = l.area_id AND u.prediction = s.suggested_class)::INTEGER AS n_agree,
       round(s.best - m.mean, 6) AS margin
FROM labels l JOIN suggested s USING (area_id)
LEFT JOIN means m ON m.area_id = l.area_id AND m.k = l.target
WHERE l.target IS DISTINCT FROM s.suggested_class
