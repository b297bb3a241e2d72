SELECT event_id, user_id, amount_usd,
       (amount_usd - amount_mean) / nullif(amount_standard_deviation, 0) AS z_score,
       amount_usd / nullif(amount_median, 0) AS median_ratio
FROM (SELECT DISTINCT * FROM incoming_transactions)
LEFT JOIN ${user_amount_stats} USING (user_id)
