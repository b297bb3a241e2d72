WITH codes AS (
    SELECT *, list_position(['code', 'code3', 'numcode', 'phonecode'], code_kind) AS trust
    FROM ${country_lookup}
    WHERE name IS NOT NULL
)
SELECT t.id, t.merchant_country,
       first(c.code_kind ORDER BY c.trust) AS code_kind,
       first(c.name ORDER BY c.trust, c.name) AS country_name,
       count(DISTINCT c.name)::INTEGER AS candidates
FROM bank_transactions t
LEFT JOIN codes c ON c.code = upper(t.merchant_country)
GROUP BY t.id, t.merchant_country
