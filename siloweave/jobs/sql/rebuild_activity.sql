SELECT DISTINCT q.*
FROM ${qualifying_log} q
JOIN installations i ON i.id = q.installation_id
WHERE q.id <= i.max_ual
