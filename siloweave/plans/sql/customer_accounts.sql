SELECT DISTINCT installation_id, id AS user_id, organization_id
FROM app_users
WHERE organization_id <> 15
