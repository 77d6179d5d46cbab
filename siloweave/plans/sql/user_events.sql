-- Each log row that has a user and a date, once.
SELECT DISTINCT * FROM users_actions_log WHERE user_id IS NOT NULL AND date IS NOT NULL
