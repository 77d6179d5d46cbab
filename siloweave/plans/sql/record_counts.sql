WITH germplasm AS (
    SELECT installation_id, research_group_id, count(*) AS n
    FROM research_records WHERE source_table = 'germplasms' GROUP BY ALL
), measured AS (
    SELECT installation_id, research_group_id, count(*) AS n, count(scale_id) AS scaled
    FROM research_records WHERE source_table = 'variables' GROUP BY ALL
)
SELECT coalesce(g.installation_id, m.installation_id) AS installation_id,
       coalesce(g.research_group_id, m.research_group_id) AS research_group_id,
       g.n AS germplasms_count, m.n AS variables_count, m.scaled AS with_scales
FROM germplasm g
FULL JOIN measured m
  ON m.installation_id = g.installation_id
 AND m.research_group_id IS NOT DISTINCT FROM g.research_group_id
