WITH steps AS (
    SELECT *, (tp - lag(tp) OVER (PARTITION BY model_name, basis ORDER BY point_no)) / positives
                  * tp / nullif(tp + fp, 0) AS area
    FROM ${curve_points}
)
SELECT model_name, max(tp) AS positives, sum(area) FILTER (basis = 'score') AS average_precision,
       sum(area) FILTER (basis = 'prediction') AS hard_average_precision
FROM steps
GROUP BY model_name
