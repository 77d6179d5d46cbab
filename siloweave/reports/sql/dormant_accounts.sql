SELECT u.installation_id, u.id AS user_id, u.organization_id, max(l.date) AS last_activity,
       (DATE '2023-01-01' - max(l.date)::DATE)::INTEGER AS idle_days
FROM app_users u
LEFT JOIN users_actions_log l
       ON l.installation_id = u.installation_id AND l.user_id = u.id AND l.date < '2023-01-01'
WHERE u.active = 1 AND u.organization_id <> 15
  AND (u.creation_date IS NULL OR u.creation_date < '2022-10-03')
GROUP BY u.installation_id, u.id, u.organization_id
HAVING last_activity IS NULL OR last_activity < '2022-10-03'
