WITH dated AS (
    SELECT DISTINCT l.*, coalesce(l.id <= i.max_ual, false) AS is_old
    FROM users_actions_log l
    LEFT JOIN installations i ON i.id = l.installation_id
    WHERE l.date IS NOT NULL
)
SELECT installation_id, date::DATE AS day, count(*) AS actions,
       count(DISTINCT user_id) AS active_users,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM dated
GROUP BY ALL
