WITH exported AS (
    SELECT 'users_actions_log' AS export, installation_id FROM users_actions_log
    UNION ALL SELECT 'app_users', installation_id FROM app_users
    UNION ALL SELECT 'organizations', installation_id FROM organizations
    UNION ALL SELECT 'users_actions', installation_id FROM users_actions
    UNION ALL SELECT 'research_groups', installation_id FROM research_groups
    UNION ALL SELECT 'base_objects', installation_id FROM base_objects
    UNION ALL SELECT 'system_configuration', installation_id FROM system_configuration
    UNION ALL
    SELECT 'research_records', installation_id FROM research_records
    WHERE source_table IN ('germplasms', 'variables', 'field_entities')
    UNION ALL
    SELECT 'lookup_names', installation_id FROM lookup_names
    WHERE source_table IN ('application_modules', 'countries', 'users_actions_categories',
                           'users_actions_types')
), wanted AS (
    SELECT installation_id,
           unnest(['users_actions_log', 'app_users', 'organizations', 'users_actions',
                   'research_groups', 'base_objects', 'system_configuration', 'research_records',
                   'lookup_names']) AS export
    FROM ${enabled_sources}
    UNION
    SELECT 0, unnest(['users_actions', 'lookup_names'])
)
SELECT w.installation_id, w.export, 'loaded' AS status, count(e.export) AS row_count
FROM wanted w
LEFT JOIN exported e ON e.export = w.export AND e.installation_id = w.installation_id
GROUP BY w.installation_id, w.export
UNION ALL
SELECT 7, 'installations', 'loaded', count(*) FROM installations
