SELECT user_id, fraudster, count(*) AS transactions,
       count(DISTINCT created_date::DATE) AS active_days,
       count(*) / (max(created_date)::DATE - min(created_date)::DATE + 1) AS per_day,
       avg(amount_usd) AS amount_mean,
       ((SELECT epoch_us(max(created_date)) FROM bank_transactions) - epoch_us(max(created_date)))
           // 86400000000 AS days_since_last
FROM ${labelled_transactions}
GROUP BY user_id, fraudster
