-- The log rows that count as customer activity, repeats included.
SELECT l.*
FROM ${recent_log} l
WHERE EXISTS (SELECT 1 FROM users_actions a
              WHERE a.installation_id = l.installation_id AND a.id = l.action_id
                AND a.to_display = 1)
  AND EXISTS (SELECT 1 FROM app_users u
              WHERE u.installation_id = l.installation_id AND u.id = l.user_id
                AND u.organization_id <> 15)
