SELECT * REPLACE (if(newly_locked, 'LOCKED', state) AS state)
FROM (
    SELECT u.*, coalesce(s.strikes, 0) AS strikes,
           coalesce(s.blocked, false) AND upper(u.state) <> 'LOCKED' AS newly_locked
    FROM users u
    LEFT JOIN ${user_strikes} s ON s.user_id = u.id
)
