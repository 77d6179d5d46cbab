WITH versions AS (
    SELECT 'users_actions_log' AS table_name, installation_id, id, count(*) AS n
    FROM users_actions_log t GROUP BY installation_id, id, t
    UNION ALL
    SELECT 'am_ual', installation_id, id, count(*) FROM am_ual t GROUP BY installation_id, id, t
    UNION ALL
    SELECT 'app_users', installation_id, id, count(*)
    FROM app_users t GROUP BY installation_id, id, t
    UNION ALL
    SELECT 'organizations', installation_id, id, count(*)
    FROM organizations t GROUP BY installation_id, id, t
    UNION ALL
    SELECT 'users_actions', installation_id, id, count(*)
    FROM users_actions t GROUP BY installation_id, id, t
)
SELECT table_name, installation_id, id, sum(n)::BIGINT AS copies, count(*) AS versions
FROM versions
GROUP BY table_name, installation_id, id
HAVING sum(n) > 1
