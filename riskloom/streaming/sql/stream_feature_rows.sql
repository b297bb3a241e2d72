SELECT e.event_id, e.id, f.* EXCLUDE (id)
FROM (WITH bank_transactions AS ${events_as_transactions} FROM ${feature_table}) f
JOIN (SELECT DISTINCT event_id, id FROM incoming_transactions) e ON e.event_id = f.id
WHERE e.id IS NOT NULL
