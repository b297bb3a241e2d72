-- By the rank-sum formula, in which tied rows share their mean rank.
WITH ranked AS (
    SELECT model_name, label,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank,
           (rank() OVER by_call + count(*) OVER by_call) / 2 AS call_rank
    FROM ${labelled_scores}
    WINDOW by_score AS (PARTITION BY model_name ORDER BY score),
           by_call AS (PARTITION BY model_name ORDER BY prediction)
)
SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(label * score_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       (sum(label * call_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS hard_roc_auc
FROM ranked
GROUP BY model_name
