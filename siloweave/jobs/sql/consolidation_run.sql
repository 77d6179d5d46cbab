WITH sources AS ${enabled_sources}
SELECT 'am_users_actions' AS output_name, count(*) AS row_count FROM ${published_catalog}
UNION ALL
SELECT 'installations', count(*) FROM ${published_installations}
UNION ALL
SELECT 'am_users', count(*) FROM app_users JOIN sources USING (installation_id)
UNION ALL
SELECT 'am_organizations', count(*) FROM ${organization_list} o JOIN sources USING (installation_id)
UNION ALL
SELECT 'export', count(*) FROM organizations JOIN sources USING (installation_id)
UNION ALL
SELECT 'am_ual', count(*) + (SELECT count(*) FROM am_ual)
FROM ${missing_delta} d JOIN sources USING (installation_id)
