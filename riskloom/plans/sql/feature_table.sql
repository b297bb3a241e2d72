SELECT *
FROM (
    SELECT transaction_id AS id, user_id, fraudster, currency, transaction_state, type, source,
           entry_method, amount_usd, is_crypto, merchant_country, month, day, day_of_week,
           is_weekend, quarter, has_email, phone_country, user_country, age, kyc,
           failed_sign_in_attempts, diff_in_days
    FROM ${joined_transactions}
)
WHERE COLUMNS(*) IS NOT NULL
