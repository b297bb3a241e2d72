SELECT u.country_name AS user_country, t.country_name AS merchant_country,
       count(*) AS transactions, sum(fraudster)::BIGINT AS fraud_transactions,
       sum(fraudster * amount_usd)::BIGINT AS fraud_amount, avg(fraudster) AS fraud_rate
FROM ${clean_transactions} t
JOIN ${clean_users} u ON u.id = t.user_id
WHERE u.country_name IS NOT NULL AND t.country_name IS NOT NULL
GROUP BY 1, 2
