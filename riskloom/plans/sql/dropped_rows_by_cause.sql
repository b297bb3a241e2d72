SELECT fraudster,
       CASE WHEN id IS NULL THEN 'unknown_user'
            WHEN is_crypto IS NULL THEN 'unknown_currency'
            WHEN merchant_country IS NULL THEN 'merchant_country'
            WHEN user_country IS NULL THEN 'user_country'
            WHEN phone_country IS NULL THEN 'phone_country'
            WHEN age IS NULL THEN 'birth_year'
            WHEN kyc IS NULL THEN 'kyc'
            WHEN failed_sign_in_attempts IS NULL THEN 'failed_sign_in_attempts'
            ELSE 'kept' END AS cause,
       count(*) AS transactions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY fraudster) AS percent
FROM ${joined_transactions}
GROUP BY 1, 2
