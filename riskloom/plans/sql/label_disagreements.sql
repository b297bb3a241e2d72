WITH disputed(user_id, kind) AS (
    SELECT id, 'listed_only' FROM users WHERE NOT is_fraudster AND id IN ${listed_users}
    UNION ALL
    SELECT id, 'flagged_only' FROM users WHERE is_fraudster AND id NOT IN ${listed_users}
    UNION ALL
    SELECT user_id, 'no_account' FROM ${listed_users} WHERE user_id NOT IN (SELECT id FROM users)
)
SELECT user_id, kind, count(t.id) AS transactions,
       coalesce(sum(t.amount_usd), 0)::BIGINT AS amount_sum
FROM disputed
LEFT JOIN bank_transactions t USING (user_id)
GROUP BY user_id, kind
