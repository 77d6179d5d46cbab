SELECT e.* EXCLUDE (installation_id, status),
       (SELECT count(*) FROM app_users u WHERE u.installation_id = e.installation_id) AS user_rows,
       e.installation_id
FROM ${checked_entries} e
WHERE status = 'enabled'
