SELECT user_id, transaction_id, flagged_at, coalesce(decision, 'open') AS status, review_id,
       reviewed_at
FROM ${numbered_flags}
LEFT JOIN ${final_reviews} USING (transaction_id)
