SELECT t.id, upper(t.currency) AS currency, t.amount, upper(t.state) AS state, t.created_date,
       upper(t.merchant_category) AS merchant_category,
       upper(t.merchant_country) AS merchant_country, upper(t.entry_method) AS entry_method,
       t.user_id, upper(t.type) AS type, upper(t.source) AS source, t.amount_usd, t.fraudster,
       t.is_crypto, n.name AS country_name
FROM ${labelled_transactions} t
LEFT JOIN ${country_names} n ON n.code = upper(t.merchant_country)
