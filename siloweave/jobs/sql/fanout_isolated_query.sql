SELECT o.id AS organization_id, o.name AS organization, count(DISTINCT u.id) AS user_count,
       o.installation_id
FROM organizations o
JOIN app_users u ON u.installation_id = o.installation_id AND u.organization_id = o.id
WHERE o.installation_id IN ${enabled_sources}
GROUP BY o.installation_id, o.id, o.name
QUALIFY row_number() OVER (PARTITION BY o.installation_id ORDER BY user_count DESC, o.id) <= 3
