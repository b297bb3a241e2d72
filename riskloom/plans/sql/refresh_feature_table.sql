WITH merged_transactions AS MATERIALIZED ${upsert_transactions},
merged_users AS MATERIALIZED ${upsert_users}
SELECT *
FROM (
    WITH bank_transactions AS (FROM merged_transactions), users AS (FROM merged_users)
    FROM ${feature_table}
)
