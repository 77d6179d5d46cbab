SELECT a.id, a.name, a.path, a.arguments,
       a.action_type_id,
       max(n.name) FILTER (n.source_table = 'users_actions_types' AND n.id = a.action_type_id)
           AS action_type,
       a.category_id,
       max(n.name) FILTER (n.source_table = 'users_actions_categories' AND n.id = a.category_id)
           AS category,
       a.appmod_id,
       max(n.name) FILTER (n.source_table = 'application_modules' AND n.id = a.appmod_id) AS appmod,
       a.installation_id
FROM users_actions a
LEFT JOIN lookup_names n ON n.installation_id = a.installation_id
GROUP BY ALL
