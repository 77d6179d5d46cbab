SELECT * FROM users_actions_log WHERE year(date) >= 2020
