-- The rows of each label at or above each threshold, and a point 0 above them all.
WITH ranked AS (
    SELECT model_name, label, unnest(['score', 'prediction']) AS basis,
           unnest([score, prediction]) AS threshold
    FROM ${labelled_scores}
), points AS (
    SELECT DISTINCT model_name, basis, dense_rank() OVER down AS point_no, threshold,
           (sum(1 - label) OVER down)::BIGINT AS fp, (sum(label) OVER down)::BIGINT AS tp,
           nullif(sum(1 - label) OVER curve, 0) AS negatives,
           nullif(sum(label) OVER curve, 0) AS positives
    FROM ranked
    WINDOW curve AS (PARTITION BY model_name, basis), down AS (curve ORDER BY threshold DESC)
)
SELECT * FROM points
UNION ALL
SELECT model_name, basis, 0, NULL, 0, 0, negatives, positives FROM points WHERE point_no = 1
