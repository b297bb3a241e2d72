SELECT attribute, value, count(*) AS transactions, sum(fraudster)::BIGINT AS fraud_transactions,
       count(DISTINCT user_id) FILTER (fraudster = 1) AS fraud_users,
       avg(fraudster) AS fraud_rate,
       avg(fraudster) / (SELECT nullif(avg(fraudster), 0) FROM ${labelled_transactions}) AS lift
FROM ${transaction_categories}
GROUP BY attribute, value
