SELECT user_id, strikes, flagged_at AS blocked_at, transaction_id
FROM ${numbered_flags}
WHERE place = 3
