WITH scalings AS ${input_scalings}, vocabulary AS ${category_vocabulary}
SELECT transaction_id AS id, * EXCLUDE (transaction_id),
       (SELECT 4 + count(*) FROM vocabulary)::INTEGER AS vector_size
FROM ${encoded_transactions}
WHERE transaction_id IN (SELECT id FROM ${feature_table})
