WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank
    FROM (SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM ${labelled_scores})
    WINDOW by_score AS (PARTITION BY model_name, month_start ORDER BY score)
)
SELECT model_name, month_start, count(*) AS scored, sum(label)::BIGINT AS positives,
       sum(prediction)::BIGINT AS flagged,
       coalesce(sum(label * prediction) / nullif(flagged, 0), 0) AS precision,
       coalesce(sum(label * prediction) / nullif(positives, 0), 0) AS recall,
       (sum(label * score_rank) - positives * (positives + 1) / 2)
           / nullif(positives * (scored - positives), 0) AS roc_auc
FROM ranked
GROUP BY model_name, month_start
