SELECT l.*, i.max_ual
FROM users_actions_log l
JOIN installations i ON i.id = l.installation_id
WHERE l.id > i.max_ual
