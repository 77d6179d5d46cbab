SELECT source_table AS kind,
       id,
       research_group_id,
       CASE WHEN source_table = 'variables' THEN scale_id END AS scale_id,
       installation_id
FROM research_records
WHERE source_table IN ('germplasms', 'variables', 'field_entities')
  AND installation_id IN ${enabled_sources}
