-- The last written score row of each run and area.
SELECT run_id, area_id, pred_id, fold, scores, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, area_id ORDER BY scored_at DESC, pred_id DESC) AS rk
    FROM cv_predictions)
WHERE rk = 1
