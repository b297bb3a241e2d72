SELECT id, user_id, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       count(*) OVER last_week AS count_7d,
       coalesce(sum(amount_usd) OVER last_hour, 0)::BIGINT AS amount_1h,
       coalesce(sum(amount_usd) OVER last_day, 0)::BIGINT AS amount_24h,
       coalesce(sum(amount_usd) OVER last_week, 0)::BIGINT AS amount_7d
FROM bank_transactions
WINDOW in_time AS (PARTITION BY user_id ORDER BY epoch_us(created_date)),
       last_hour AS (in_time RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
       last_day AS (in_time RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       last_week AS (in_time RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
