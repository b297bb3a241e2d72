SELECT id, fraudster,
       CASE decision WHEN 'fraud' THEN 1 WHEN 'genuine' THEN 0 ELSE fraudster END AS label,
       review_id
FROM ${labelled_transactions}
LEFT JOIN ${final_reviews} ON transaction_id = id
