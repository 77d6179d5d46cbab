SELECT DISTINCT b.id AS research_group_id,
       regexp_replace(b.name, '^([=+\-@\t\r])', '''\1') AS research_group_name,
       regexp_replace(u.name, '^([=+\-@\t\r])', '''\1') AS owner, b.installation_id
FROM base_objects b
JOIN research_groups g ON g.installation_id = b.installation_id AND g.id = b.id
LEFT JOIN app_users u ON u.installation_id = b.installation_id AND u.id = b.user_id
WHERE b.installation_id IN (
    SELECT c.installation_id FROM ${checked_entries} c JOIN source_registry r USING (entry_no)
    WHERE c.status = 'enabled' AND r."database" = 'app')
