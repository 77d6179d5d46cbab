WITH master AS (SELECT * FROM users_actions WHERE installation_id = 0),
wanted AS (
    SELECT installation_id, id FROM users_actions WHERE installation_id <> 0
    UNION
    SELECT installation_id, unnest((SELECT list(id) FROM master))
    FROM (SELECT DISTINCT installation_id FROM users_actions WHERE installation_id <> 0)
)
SELECT w.installation_id, w.id AS action_id,
       CASE WHEN a.id IS NULL THEN 'missing'
            WHEN m.id IS NULL THEN 'extra'
            WHEN coalesce(a.to_display = 1, false) <> coalesce(m.to_display = 1, false)
                THEN 'visibility'
            WHEN a.path IS DISTINCT FROM m.path THEN 'path'
            WHEN a.name IS DISTINCT FROM m.name THEN 'name' END AS drift,
       (SELECT count(DISTINCT l.id) FROM users_actions_log l
        WHERE l.installation_id = w.installation_id AND l.action_id = w.id) AS log_rows
FROM wanted w
LEFT JOIN users_actions a ON a.installation_id = w.installation_id AND a.id = w.id
LEFT JOIN master m ON m.id = w.id
WHERE drift IS NOT NULL
