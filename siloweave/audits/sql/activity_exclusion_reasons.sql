SELECT l.installation_id,
       CASE WHEN i.max_ual IS NULL THEN 'no_watermark'
            WHEN l.id <= i.max_ual THEN 'already_seen'
            WHEN l.date IS NULL THEN 'no_date'
            WHEN year(l.date) < 2020 THEN 'before_2020'
            WHEN a.id IS NULL THEN 'unknown_action'
            WHEN a.to_display IS DISTINCT FROM 1 THEN 'hidden_action'
            WHEN u.id IS NULL THEN 'unknown_user'
            WHEN u.organization_id IS NULL THEN 'no_organization'
            WHEN u.organization_id = 15 THEN 'staff'
            ELSE 'due' END AS reason,
       count(DISTINCT l.id) AS row_count
FROM users_actions_log l
LEFT JOIN installations i ON i.id = l.installation_id
LEFT JOIN users_actions a ON a.installation_id = l.installation_id AND a.id = l.action_id
LEFT JOIN app_users u ON u.installation_id = l.installation_id AND u.id = l.user_id
GROUP BY ALL
