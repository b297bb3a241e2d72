SELECT f.user_id, f.transaction_id, f.top_score, f.flagged_at,
       (SELECT count(DISTINCT review_id) FROM reviews r WHERE r.transaction_id = f.transaction_id)
           AS undecided_reviews,
       t.amount_usd, t.created_date
FROM ${numbered_flags} f
LEFT JOIN bank_transactions t ON t.id = f.transaction_id
WHERE f.transaction_id NOT IN (SELECT transaction_id FROM ${final_reviews})
