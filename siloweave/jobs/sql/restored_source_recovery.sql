WITH ends AS (SELECT installation_id, max(id) AS last_id FROM users_actions_log GROUP BY 1)
SELECT a.*, if(e.last_id < i.max_ual AND a.id > e.last_id, 'archive', 'activity') AS stored_in,
       if(e.last_id < i.max_ual, e.last_id, i.max_ual) AS max_ual
FROM am_ual a
LEFT JOIN installations i ON i.id = a.installation_id
LEFT JOIN ends e ON e.installation_id = a.installation_id
