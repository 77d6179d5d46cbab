WITH people AS (SELECT DISTINCT *, id AS user_id FROM app_users),
accounts AS (
    SELECT installation_id, organization_id, count(*) AS user_count,
           count(*) FILTER (active = 1) AS enabled_users,
           count(*) FILTER (is_adminisrator = 1) AS admins
    FROM people GROUP BY ALL
), holdings AS (
    SELECT g.installation_id, g.organization_id, count(DISTINCT g.id) AS group_count,
           count(*) FILTER (source_table = 'germplasms') AS germplasms,
           count(*) FILTER (source_table = 'variables') AS variables,
           count(*) FILTER (source_table = 'field_entities') AS field_entities
    FROM research_groups g
    LEFT JOIN research_records r
           ON r.installation_id = g.installation_id AND r.research_group_id = g.id
    GROUP BY ALL
), activity AS (
    SELECT installation_id, organization_id, count(DISTINCT l.id) AS actions,
           max(date) AS last_activity
    FROM users_actions_log l JOIN people USING (installation_id, user_id)
    GROUP BY ALL
)
SELECT installation_id, organization_id, organization,
       coalesce(user_count, 0) AS user_count, coalesce(enabled_users, 0) AS enabled_users,
       coalesce(admins, 0) AS admins, coalesce(group_count, 0) AS group_count,
       coalesce(germplasms, 0) AS germplasms, coalesce(variables, 0) AS variables,
       coalesce(field_entities, 0) AS field_entities, coalesce(actions, 0) AS actions, last_activity
FROM (SELECT installation_id, id AS organization_id, name AS organization FROM organizations) o
LEFT JOIN accounts USING (installation_id, organization_id)
LEFT JOIN holdings USING (installation_id, organization_id)
LEFT JOIN activity USING (installation_id, organization_id)
WHERE organization_id <> 15
