SELECT a.*,
       (SELECT count(DISTINCT l.id) FROM users_actions_log l
        WHERE l.installation_id = a.installation_id AND l.action_id = a.id) AS uses
FROM ${named_actions} a
