WITH accounts AS (
    SELECT 'user' AS entity, is_fraudster::INTEGER AS fraud_class, has_email::VARCHAR AS has_email,
           country_name AS user_country, terms_version::VARCHAR AS terms_version, state, kyc,
           failed_sign_in_attempts::VARCHAR AS failed_sign_in_attempts
    FROM ${clean_users}
), payments AS (
    SELECT 'transaction' AS entity, fraudster AS fraud_class, state,
           country_name AS merchant_country, merchant_category, entry_method, source, currency,
           is_crypto::VARCHAR AS is_crypto
    FROM ${clean_transactions}
), cells AS (
    FROM (UNPIVOT accounts ON COLUMNS(* EXCLUDE (entity, fraud_class)))
    UNION ALL
    FROM (UNPIVOT payments ON COLUMNS(* EXCLUDE (entity, fraud_class)))
), counts AS (
    SELECT entity, name AS attribute, fraud_class, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT *, 100 * n / sum(n) OVER (PARTITION BY entity, attribute, fraud_class) AS percent,
       row_number() OVER (PARTITION BY entity, attribute, fraud_class ORDER BY n DESC, value)
           AS place
FROM counts
