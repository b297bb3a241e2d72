WITH confirmed AS (
    SELECT user_id, reviewed_at
    FROM bank_transactions
    JOIN ${final_reviews} ON transaction_id = id
    WHERE decision = 'fraud'
)
SELECT user_id, user_id NOT IN ${listed_users} AS added,
       count(reviewed_at) AS confirmed_transactions, min(reviewed_at) AS first_confirmed_at
FROM (FROM confirmed UNION ALL BY NAME FROM ${listed_users})
GROUP BY user_id
