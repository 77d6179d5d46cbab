SELECT row_number() OVER (PARTITION BY installation_id ORDER BY id) - 1 AS source_row, *
FROM organizations
WHERE installation_id IN ${enabled_sources}
