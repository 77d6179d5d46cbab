WITH links AS (
    SELECT 'users_actions_log.user_id' AS reference, 'users' AS target,
           installation_id, user_id AS id
    FROM users_actions_log
    UNION ALL
    SELECT 'users_actions_log.action_id', 'actions', installation_id, action_id
    FROM users_actions_log
    UNION ALL
    SELECT 'app_users.organization_id', 'organizations', installation_id, organization_id
    FROM app_users
    UNION ALL
    SELECT 'organizations.country_id', 'countries', installation_id, country_id FROM organizations
    UNION ALL
    SELECT 'research_groups.id', 'objects', installation_id, id FROM research_groups
    UNION ALL
    SELECT 'research_records.research_group_id', 'groups', installation_id, research_group_id
    FROM research_records
    UNION ALL
    SELECT 'system_configuration.research_group_id', 'groups', installation_id, research_group_id
    FROM system_configuration
), targets AS (
    SELECT 'users' AS target, installation_id, id FROM app_users
    UNION SELECT 'actions', installation_id, id FROM users_actions
    UNION SELECT 'organizations', installation_id, id FROM organizations
    UNION SELECT 'countries', installation_id, id FROM lookup_names WHERE source_table = 'countries'
    UNION SELECT 'objects', installation_id, id FROM base_objects
    UNION SELECT 'groups', installation_id, id FROM research_groups
)
SELECT l.reference, l.installation_id, count(*) AS row_count,
       count(*) FILTER (l.id IS NULL) AS null_rows,
       count(*) FILTER (l.id IS NOT NULL AND t.id IS NULL) AS orphan_rows
FROM links l
LEFT JOIN targets t ON t.target = l.target AND t.installation_id = l.installation_id AND t.id = l.id
GROUP BY ALL
