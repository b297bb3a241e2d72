-- Each flagged transaction once, with its place among its user's flags and their number.
SELECT user_id, transaction_id, max(score) AS top_score, min(scored_at) AS flagged_at,
       row_number() OVER (PARTITION BY user_id ORDER BY min(scored_at), transaction_id) AS place,
       count(*) OVER (PARTITION BY user_id) AS strikes
FROM score_log
WHERE score > 0.5 AND score <= 1
GROUP BY user_id, transaction_id
