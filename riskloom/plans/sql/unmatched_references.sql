WITH codes AS (SELECT code FROM ${country_names}),
links(link, value, matched) AS (
    SELECT 'transaction_user', user_id, user_id IN (SELECT id FROM users) FROM bank_transactions
    UNION ALL
    SELECT 'fraudster_user', user_id, user_id IN (SELECT id FROM users) FROM fraudsters
    UNION ALL
    SELECT 'transaction_currency', currency, currency IN (SELECT ccy FROM currency_details)
    FROM bank_transactions
    UNION ALL
    SELECT 'merchant_country', upper(merchant_country), upper(merchant_country) IN (FROM codes)
    FROM bank_transactions
    UNION ALL
    SELECT 'user_country', upper(country), upper(country) IN (FROM codes) FROM users
), all_links(link) AS (
    VALUES ('transaction_user'), ('fraudster_user'), ('transaction_currency'),
           ('merchant_country'), ('user_country')
)
SELECT a.link, count(l.link) AS total_rows, count(l.link) - count(value) AS null_rows,
       count(value) FILTER (NOT matched) AS unmatched_rows,
       count(DISTINCT value) FILTER (NOT matched) AS unmatched_values
FROM all_links a
LEFT JOIN links l ON l.link = a.link
GROUP BY a.link
