SELECT s.user_id, s.blocked_at, (s.user_id IN ${listed_users})::INTEGER AS fraudster,
       count(t.id) AS transactions, coalesce(sum(t.amount_usd), 0)::BIGINT AS amount_sum
FROM ${user_strikes} s
LEFT JOIN bank_transactions t
    ON t.user_id = s.user_id AND t.created_date > s.blocked_at AND upper(t.state) <> 'DECLINED'
WHERE s.blocked
GROUP BY s.user_id, s.blocked_at
