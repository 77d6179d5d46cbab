SELECT organization_id, research_group_id, research_group_name, user_id,
       germplasms_count, variables_count, with_scales, with_inheritance, installation_id,
       row_number() OVER (PARTITION BY installation_id
                          ORDER BY germplasms_count NULLS FIRST, research_group_id) AS position
FROM ${named_groups} g
JOIN ${group_holdings} h USING (installation_id, research_group_id)
