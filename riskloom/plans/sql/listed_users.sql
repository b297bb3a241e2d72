-- The users on the fraudster list.
SELECT DISTINCT user_id FROM fraudsters WHERE user_id IS NOT NULL
