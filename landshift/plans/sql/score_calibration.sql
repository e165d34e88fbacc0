WITH latest AS (
    SELECT * FROM cv_predictions QUALIFY row_number() OVER (PARTITION BY run_id, area_id ORDER BY scored_at DESC, pred_id DESC) = 1
), s AS (
    SELECT run_id, area_id, list_max(scores) AS confidence, list_position(scores, list_max(scores)) - 1 AS prediction
    FROM latest WHERE len(list_filter(scores, lambda x: isnan(x) OR isinf(x))) = 0
), labelled AS (
    SELECT run_id, confidence, prediction = list_position(['Demolition', 'Road', 'Residential', 'Commercial', 'Industrial', 'Mega Projects'], change_type) - 1 AS good
    FROM s JOIN parcels USING (area_id)
    WHERE dataset = 'train' AND prediction IS NOT NULL
      AND list_contains(['Demolition', 'Road', 'Residential', 'Commercial', 'Industrial', 'Mega Projects'], change_type)
), b AS (
    SELECT run_id, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda x: confidence >= x::DOUBLE))::INTEGER AS bin,
           count(*) AS n_areas, avg(confidence) AS mean_confidence, avg(good::INTEGER) AS accuracy
    FROM labelled GROUP BY ALL
)
SELECT *, sum(n_areas * abs(mean_confidence - accuracy)) OVER (PARTITION BY run_id) / sum(n_areas) OVER (PARTITION BY run_id) AS calibration_error
FROM b
