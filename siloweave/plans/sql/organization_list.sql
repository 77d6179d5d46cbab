SELECT org.id AS organization_id, org.name AS organization, n.name AS country, org.installation_id
FROM organizations org
JOIN lookup_names n
  ON n.installation_id = org.installation_id AND n.id = org.country_id
 AND n.source_table = 'countries'
