SELECT g.installation_id, g.id AS research_group_id, b.user_id,
       CASE WHEN b.id IS NULL THEN 'no_object'
            WHEN u.id IS NULL THEN 'no_owner'
            WHEN u.organization_id <> g.organization_id THEN 'other_organization'
            WHEN u.active IS DISTINCT FROM 1 THEN 'owner_disabled'
            WHEN u.create_research_group IS DISTINCT FROM 1 THEN 'not_permitted' END AS issue,
       (SELECT count(*) FROM research_records r
        WHERE r.installation_id = g.installation_id AND r.research_group_id = g.id) AS records
FROM research_groups g
LEFT JOIN base_objects b ON b.installation_id = g.installation_id AND b.id = g.id
LEFT JOIN (SELECT DISTINCT * FROM app_users) u
       ON u.installation_id = g.installation_id AND u.id = b.user_id
WHERE issue IS NOT NULL
