SELECT count(l.id) AS log_rows, installation_id
FROM ${enabled_sources} s
LEFT JOIN users_actions_log l USING (installation_id)
GROUP BY installation_id
