WITH erased AS (
    SELECT installation_id, id AS user_id
    FROM app_users SEMI JOIN erasure_requests USING (installation_id, organization_id)
), remaining AS (
    FROM am_ual ANTI JOIN erased USING (installation_id, user_id)
)
SELECT 'am_users' AS table_name, NULL::BIGINT AS id, u.id AS user_id, NULL::TIMESTAMP AS date,
       NULL::BIGINT AS action_id, u.installation_id
FROM app_users u ANTI JOIN erased e ON e.installation_id = u.installation_id AND e.user_id = u.id
UNION ALL
SELECT DISTINCT 'am_ual', l.*
FROM ${qualifying_log} l ANTI JOIN erased USING (installation_id, user_id)
WHERE l.installation_id IN (SELECT id FROM installations WHERE max_ual IS NOT NULL)
   OR EXISTS (FROM remaining r WHERE r.installation_id = l.installation_id AND r.id = l.id)
UNION ALL
SELECT DISTINCT 'am_ual', * FROM remaining ANTI JOIN users_actions_log USING (installation_id, id)
