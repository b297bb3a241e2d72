-- One name for each two- or three-letter code.
SELECT code, min(name) AS name
FROM ${country_lookup}
WHERE code_kind IN ('code', 'code3') AND code IS NOT NULL AND name IS NOT NULL
GROUP BY code
