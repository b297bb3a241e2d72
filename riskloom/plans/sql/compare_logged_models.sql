WITH calls AS ${labelled_scores}
SELECT a.model_name AS model_a, b.model_name AS model_b, a.label AS fraudster, count(*) AS shared,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_flag,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS only_a,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS only_b,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS neither
FROM calls a
JOIN calls b USING (transaction_id, user_id)
WHERE a.model_name < b.model_name
GROUP BY 1, 2, 3
