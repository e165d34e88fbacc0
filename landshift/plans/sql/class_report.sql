-- Precision, recall, F1 and support of all six classes per run and fold.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, area_id ORDER BY scored_at DESC, pred_id DESC) AS rk
        FROM cv_predictions) WHERE rk = 1 AND scores IS NOT NULL
), e AS (
    SELECT pred_id, u.v, u.i FROM latest, unnest(list_transform(scores, lambda v, i: {'v': v, 'i': i})) AS t(u)
    WHERE u.v IS NOT NULL
), best AS (
    SELECT pred_id, min(i) FILTER (WHERE v = mx) - 1 AS prediction FROM (
        SELECT *, max(v) OVER (PARTITION BY pred_id) AS mx FROM e) GROUP BY pred_id
), truth AS (
    SELECT area_id, CASE change_type WHEN 'Demolition' THEN 0 WHEN 'Road' THEN 1 WHEN 'Residential' THEN 2
                                     WHEN 'Commercial' THEN 3 WHEN 'Industrial' THEN 4 WHEN 'Mega Projects' THEN 5 END AS truth
    FROM parcels WHERE dataset = 'train'
), scored AS (
    SELECT l.run_id, l.fold, t.truth, b.prediction FROM latest l JOIN best b USING (pred_id) JOIN truth t USING (area_id)
    WHERE t.truth IS NOT NULL AND b.prediction IS NOT NULL
), classes AS (SELECT range AS c FROM range(6)
), per AS (
    SELECT g.run_id, g.fold, c.c,
           (SELECT count(*) FROM scored s WHERE s.run_id = g.run_id AND s.fold = g.fold AND s.truth = c.c AND s.prediction = c.c) AS tp,
           (SELECT count(*) FROM scored s WHERE s.run_id = g.run_id AND s.fold = g.fold AND s.truth = c.c) AS sup,
           (SELECT count(*) FROM scored s WHERE s.run_id = g.run_id AND s.fold = g.fold AND s.prediction = c.c) AS pred
    FROM (SELECT DISTINCT run_id, fold FROM scored) g, classes c
), f AS (
    SELECT *, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS p, CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS r FROM per
), f1 AS (
    SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM f
)
SELECT run_id::BIGINT AS run_id, fold::INTEGER AS fold, c::INTEGER AS class, CASE c WHEN 0 THEN 'Demolition' WHEN 1 THEN 'Road' WHEN 2 THEN 'Residential' WHEN 3 THEN 'Commercial' WHEN 4 THEN 'Industrial' WHEN 5 THEN 'Mega Projects' END AS class_name, p::DOUBLE AS precision,
       r::DOUBLE AS recall, f1::DOUBLE AS f1, sup::BIGINT AS support
FROM f1
