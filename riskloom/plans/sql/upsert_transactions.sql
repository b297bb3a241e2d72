WITH winners AS (SELECT * EXCLUDE (received_at, versions) FROM ${stream_upsert_transactions})
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM bank_transactions ANTI JOIN winners USING (id)
