SELECT *
FROM ${named_actions} named
SEMI JOIN (SELECT * FROM users_actions WHERE to_display = 1) shown USING (installation_id, id)
