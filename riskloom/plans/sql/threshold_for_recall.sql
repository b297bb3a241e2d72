SELECT model_name, target_percent, threshold, tp, fp, tp / (tp + fp) AS precision,
       tp / positives AS recall
FROM (SELECT *, unnest([50, 80, 90, 95]) AS target_percent FROM ${curve_points})
WHERE basis = 'score' AND 100 * tp >= target_percent * positives
QUALIFY threshold = max(threshold) OVER (PARTITION BY model_name, target_percent)
