SELECT id, user_id, count(*) OVER past AS past_count,
       count(*) FILTER (upper(state) = 'DECLINED') OVER past AS past_declined,
       coalesce(sum(amount_usd) OVER past, 0)::BIGINT AS past_amount_sum,
       avg(amount_usd) OVER past AS past_amount_mean,
       (epoch_us(created_date) - epoch_us(last_value(created_date) OVER past)) / 1e6
           AS seconds_since_previous,
       (epoch_us(created_date) - epoch_us(first_value(created_date) OVER past)) / 1e6
           / nullif(count(*) OVER past, 0) AS mean_gap_seconds
FROM bank_transactions
WINDOW past AS (
    PARTITION BY user_id ORDER BY created_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
