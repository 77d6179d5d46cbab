SELECT count(*) FILTER (r.source_table = 'field_entities') AS field_entities, installation_id
FROM ${enabled_sources} s
LEFT JOIN research_records r USING (installation_id)
GROUP BY installation_id
