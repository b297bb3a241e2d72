-- Each transaction's latest review that says fraud or genuine.
SELECT transaction_id, review_id, reviewed_at, trim(lower(verdict), ' ') AS decision
FROM reviews
WHERE decision IN ('fraud', 'genuine')
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC
)
