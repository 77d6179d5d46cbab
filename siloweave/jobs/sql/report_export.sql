SELECT 'sheet0' AS sheet, installation_id, id, name FROM organizations
UNION ALL
SELECT 'sheet1', installation_id, id, name FROM app_users
UNION ALL
SELECT 'sheet2', installation_id, id, name FROM base_objects
