SELECT model_name, count(*) FILTER (prediction = 1) AS flagged,
       count(*) FILTER (prediction = 1 AND decision = 'fraud') AS confirmed,
       count(*) FILTER (prediction = 1 AND decision = 'genuine') AS cleared,
       count(*) FILTER (prediction = 1 AND decision IS NULL) AS undecided,
       count(*) FILTER (prediction = 0 AND decision = 'fraud') AS missed,
       confirmed / nullif(confirmed + cleared, 0) AS confirm_rate
FROM ${labelled_scores}
LEFT JOIN ${final_reviews} USING (transaction_id)
GROUP BY model_name
