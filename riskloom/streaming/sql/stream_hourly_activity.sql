SELECT date_trunc('hour', created_date) AS hour_start,
       (user_id IN ${listed_users})::INTEGER AS fraudster, count(*) AS events,
       count(*) FILTER (upper(state) = 'DECLINED') AS declined,
       coalesce(sum(amount_usd), 0)::BIGINT AS amount_sum
FROM (SELECT DISTINCT * FROM incoming_transactions)
WHERE created_date IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
