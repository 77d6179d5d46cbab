SELECT installation_id, id AS research_group_id, g.organization_id,
       b.name AS research_group_name, b.user_id
FROM research_groups g
JOIN base_objects b USING (installation_id, id)
