SELECT user_id, sum(amount_usd)::BIGINT AS amount_sum, avg(amount_usd) AS amount_mean,
       stddev_samp(amount_usd) AS amount_standard_deviation,
       quantile_cont(amount_usd, 0.5) AS amount_median
FROM bank_transactions
WHERE user_id NOT IN ${listed_users}
GROUP BY user_id
