WITH kinds AS (
    SELECT installation_id, id AS research_group_id,
           unnest(['germplasms', 'variables', 'field_entities']) AS source_table
    FROM research_groups
), sizes AS (
    SELECT installation_id, source_table, research_group_id, count(id) AS size
    FROM kinds LEFT JOIN research_records USING (installation_id, source_table, research_group_id)
    GROUP BY ALL
)
SELECT installation_id, source_table, count(*) AS group_count,
       count(*) FILTER (size = 0) AS empty_groups, sum(size)::BIGINT AS records,
       list(size ORDER BY size)[(50 * count(*) + 99) // 100] AS p50,
       list(size ORDER BY size)[(90 * count(*) + 99) // 100] AS p90,
       list(size ORDER BY size)[(99 * count(*) + 99) // 100] AS p99,
       max(size) AS largest
FROM sizes
GROUP BY installation_id, source_table
