WITH scored_users AS (
    SELECT DISTINCT user_id, label, coalesce(strikes, 0) AS strikes
    FROM ${labelled_scores}
    LEFT JOIN ${user_strikes} USING (user_id)
), effects AS (
    SELECT strike_limit::INTEGER AS strike_limit,
           (SELECT count(*) FROM scored_users WHERE label = 1 AND strikes >= l.strike_limit)
               AS fraudsters_blocked,
           (SELECT count(*) FROM scored_users WHERE label = 0 AND strikes >= l.strike_limit)
               AS honest_blocked,
           (SELECT count(*) FROM scored_users WHERE label = 1 AND strikes < l.strike_limit)
               AS fraudsters_missed
    FROM generate_series(1, 5) l(strike_limit)
)
SELECT *,
       coalesce(fraudsters_blocked / nullif(fraudsters_blocked + honest_blocked, 0), 0)
           AS precision,
       coalesce(fraudsters_blocked / nullif(fraudsters_blocked + fraudsters_missed, 0), 0) AS recall
FROM effects
