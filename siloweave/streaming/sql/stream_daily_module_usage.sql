SELECT l.installation_id, l.date::DATE AS day, a.appmod_id, count(DISTINCT l.id) AS actions,
       min(l.date) AS first_at, max(l.date) AS last_at
FROM ${recent_log} l
JOIN users_actions a ON a.installation_id = l.installation_id AND a.id = l.action_id
WHERE a.to_display = 1 AND a.appmod_id IS NOT NULL
GROUP BY ALL
