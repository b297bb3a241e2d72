SELECT user_id, fraudster, count(*) AS transactions,
       count(*) FILTER (state = 'DECLINED') AS declined,
       coalesce(sum(amount_usd) FILTER (state = 'DECLINED'), 0)::BIGINT AS declined_amount,
       avg((state = 'DECLINED')::INTEGER) AS decline_rate
FROM ${clean_transactions}
GROUP BY user_id, fraudster
