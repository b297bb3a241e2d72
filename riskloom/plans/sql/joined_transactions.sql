-- Every transaction with its account and all derived values, before incomplete rows are dropped.
SELECT t.id AS transaction_id, t.user_id, t.fraudster, t.currency, t.state AS transaction_state,
       t.type, t.source, t.entry_method, t.amount_usd * 100 AS amount_usd, t.is_crypto,
       t.country_name AS merchant_country,
       month(t.created_date)::INTEGER AS month,
       day(t.created_date)::INTEGER AS day,
       (isodow(t.created_date) - 1)::INTEGER AS day_of_week,
       (isodow(t.created_date) >= 6)::INTEGER AS is_weekend,
       quarter(t.created_date)::INTEGER AS quarter,
       u.has_email, u.phone_country, u.country_name AS user_country, 2020 - u.birth_year AS age,
       u.kyc, u.failed_sign_in_attempts,
       floor((epoch_us(t.created_date) - epoch_us(u.created_date)) / 86400e6)::BIGINT
           AS diff_in_days,
       t.merchant_category, t.created_date AS transaction_date, u.id, u.is_fraudster,
       u.terms_version, u.state AS user_state, u.created_date
FROM ${clean_transactions} t
LEFT JOIN ${clean_users} u ON u.id = t.user_id
