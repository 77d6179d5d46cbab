SELECT e.* EXCLUDE (installation_id),
       (SELECT count(*) FROM users_actions_log l WHERE l.installation_id = e.installation_id)
           AS log_rows,
       e.installation_id
FROM ${checked_entries} e
WHERE status IN ('missing_field', 'bad_id', 'duplicate')
