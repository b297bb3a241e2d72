SELECT user_id, strikes, min(flagged_at) AS first_flag_at, strikes >= 3 AS blocked,
       min(flagged_at) FILTER (place = 3) AS blocked_at
FROM ${numbered_flags}
GROUP BY user_id, strikes
