WITH used AS (
    SELECT c.*, a.appmod_id
    FROM ${customer_activity} c
    JOIN users_actions a ON a.installation_id = c.installation_id AND a.id = c.action_id
), everyone AS (SELECT installation_id, count(DISTINCT user_id) AS n FROM used GROUP BY ALL)
SELECT m.installation_id, m.id AS appmod_id, m.name AS appmod, count(u.id) AS actions,
       count(DISTINCT u.user_id) AS user_count, min(u.date) AS first_used,
       count(DISTINCT u.user_id) / e.n AS adoption
FROM lookup_names m
JOIN everyone e ON e.installation_id = m.installation_id
LEFT JOIN used u ON u.installation_id = m.installation_id AND u.appmod_id = m.id
WHERE m.source_table = 'application_modules'
GROUP BY m.installation_id, m.id, m.name, e.n
