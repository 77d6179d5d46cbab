WITH source AS (
    SELECT DISTINCT l.*, q.id IS NOT NULL AS qualifies
    FROM users_actions_log l
    LEFT JOIN ${qualifying_log} q ON q.installation_id = l.installation_id AND q.id = l.id
), compared AS (
    SELECT coalesce(s.installation_id, c.installation_id) AS installation_id,
           coalesce(s.id, c.id) AS id,
           s.qualifies,
           count(c.id) AS copies,
           bool_or(c.user_id IS DISTINCT FROM s.user_id OR c.date IS DISTINCT FROM s.date
                   OR c.action_id IS DISTINCT FROM s.action_id) AS differs
    FROM source s
    FULL JOIN am_ual c ON c.installation_id = s.installation_id AND c.id = s.id
    GROUP BY 1, 2, 3
)
SELECT k.installation_id, k.id,
       CASE WHEN qualifies AND copies = 0 THEN 'missing'
            WHEN qualifies IS NULL THEN 'gone'
            WHEN copies > 0 AND NOT qualifies THEN 'unqualified'
            WHEN copies > 0 AND differs THEN 'changed'
            WHEN copies > 1 THEN 'repeated' END AS issue,
       copies
FROM compared k
JOIN installations i ON i.id = k.installation_id AND k.id <= i.max_ual
WHERE issue IS NOT NULL
