SELECT fraudster, type, count(*) AS transactions, sum(amount_usd)::BIGINT AS amount_sum,
       avg(amount_usd) AS amount_mean, stddev_samp(amount_usd) AS amount_standard_deviation,
       quantile_cont(amount_usd, 0.5) AS amount_median
FROM ${clean_transactions}
GROUP BY fraudster, type
