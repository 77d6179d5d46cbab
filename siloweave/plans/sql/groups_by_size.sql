SELECT installation_id, research_group_id, germplasms_count,
       row_number() OVER (PARTITION BY installation_id
                          ORDER BY germplasms_count NULLS FIRST, research_group_id) - 1 AS place
FROM ${group_holdings}
