WITH merged AS MATERIALIZED ${upsert_transactions},
concerned AS MATERIALIZED (
    SELECT user_id FROM merged WHERE event_id IS NOT NULL
    UNION
    SELECT t.user_id FROM bank_transactions t JOIN merged USING (id) WHERE event_id IS NOT NULL
)
SELECT *, user_id IN (FROM concerned) AS refreshed
FROM (WITH bank_transactions AS (FROM merged) FROM ${user_amount_stats})
