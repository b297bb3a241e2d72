SELECT u.id AS user_id, (u.id IN ${listed_users})::INTEGER AS fraudster, t.id AS transaction_id,
       t.created_date AS transaction_date,
       floor((epoch_us(t.created_date) - epoch_us(u.created_date)) / 86400e6)::BIGINT
           AS diff_in_days
FROM users u
LEFT JOIN bank_transactions t ON t.user_id = u.id
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY t.created_date, t.id) = 1
