SELECT country, count(*) AS organizations, installation_id
FROM ${organization_list}
WHERE installation_id IN ${enabled_sources}
GROUP BY ALL
