-- Each usable logged score once, with its label and its hard prediction.
SELECT DISTINCT *, (user_id IN ${listed_users})::INTEGER AS label,
       (score > 0.5)::INTEGER AS prediction
FROM score_log
WHERE score BETWEEN 0 AND 1
