SELECT a.installation_id, a.id AS action_id, a.name AS action,
       count(DISTINCT l.id) AS earlier_uses, max(l.date) AS last_used
FROM users_actions a
LEFT JOIN users_actions_log l
       ON l.installation_id = a.installation_id AND l.action_id = a.id AND l.date < '2023-01-01'
WHERE a.to_display = 1 AND a.installation_id <> 0
GROUP BY ALL
HAVING count(*) FILTER (l.date >= '2022-01-01') = 0
