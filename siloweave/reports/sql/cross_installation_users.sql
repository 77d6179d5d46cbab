SELECT lower(trim(u.name, ' ')) AS login,
       count(DISTINCT u.installation_id) AS installation_count,
       count(DISTINCT (u.installation_id, u.id)) AS accounts,
       count(DISTINCT (u.installation_id, u.id)) FILTER (u.organization_id = 15) AS staff_accounts,
       count(DISTINCT (l.installation_id, l.id)) FILTER (l.id IS NOT NULL) AS actions,
       max(l.date) AS last_activity
FROM app_users u
LEFT JOIN users_actions_log l ON l.installation_id = u.installation_id AND l.user_id = u.id
WHERE login <> ''
GROUP BY login
HAVING installation_count >= 2
