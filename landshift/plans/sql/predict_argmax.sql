-- Position of the largest score (lowest position on ties), by ranking the unnested scores.
WITH e AS (
    SELECT pred_id, u.v, u.i
    FROM cv_predictions, unnest(list_transform(scores, lambda v, i: {'v': v, 'i': i})) AS t(u)
    WHERE u.v IS NOT NULL
), best AS (
    SELECT pred_id, min(i) FILTER (WHERE v = mx) AS p FROM (
        SELECT *, max(v) OVER (PARTITION BY pred_id) AS mx FROM e) GROUP BY pred_id
)
SELECT c.pred_id, c.run_id, c.area_id, c.fold, (b.p - 1)::INTEGER AS prediction
FROM cv_predictions c LEFT JOIN best b USING (pred_id)
