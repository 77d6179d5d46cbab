WITH inherited AS (
    SELECT installation_id, research_group_id, count(subkey) AS n
    FROM ${inheritance_settings} GROUP BY ALL
)
SELECT installation_id, research_group_id, germplasms_count, variables_count, with_scales,
       inherited.n AS with_inheritance
FROM (SELECT installation_id, id AS research_group_id FROM research_groups) g
LEFT JOIN ${record_counts} r USING (installation_id, research_group_id)
LEFT JOIN inherited USING (installation_id, research_group_id)
