SELECT c.*, i.name AS installation, u.name AS username, u.organization_id,
       o.name AS organization, located.country, a.name AS action, a.appmod
FROM (SELECT DISTINCT * FROM am_ual) c
LEFT JOIN installations i ON i.id = c.installation_id
LEFT JOIN (SELECT DISTINCT * FROM app_users) u
       ON u.installation_id = c.installation_id AND u.id = c.user_id
LEFT JOIN organizations o ON o.installation_id = c.installation_id AND o.id = u.organization_id
LEFT JOIN ${organization_list} located
       ON located.installation_id = c.installation_id AND located.organization_id = o.id
LEFT JOIN (SELECT * FROM ${action_catalog} WHERE installation_id = 0) a ON a.id = c.action_id
