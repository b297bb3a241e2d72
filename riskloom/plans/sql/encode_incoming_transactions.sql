WITH scalings AS MATERIALIZED ${input_scalings}, vocabulary AS MATERIALIZED ${category_vocabulary}
SELECT transaction_id AS event_id, * EXCLUDE (transaction_id, fraudster),
       (10 - len(hot_slots))::INTEGER AS unset_inputs
FROM (WITH bank_transactions AS ${events_as_transactions} FROM ${encoded_transactions})
