SELECT row_number() OVER (ORDER BY installation_id, organization_id) - 1 AS index, *
FROM ${organization_list}
WHERE installation_id IN ${enabled_sources}
