SELECT user_id, count(*) AS transactions, sum(amount_usd)::BIGINT AS amount_sum,
       avg(amount_usd) AS amount_mean, stddev_samp(amount_usd) AS amount_standard_deviation,
       max(created_date) AS last_transaction_at
FROM bank_transactions
WHERE user_id NOT IN ${listed_users}
GROUP BY user_id
