SELECT installation_id, max(id) AS max_id FROM users_actions_log GROUP BY installation_id
