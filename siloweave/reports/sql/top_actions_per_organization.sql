SELECT c.installation_id, c.organization_id,
       (row_number() OVER (organization ORDER BY count(*) DESC, c.action_id))::INTEGER AS position,
       c.action_id, a.name AS action, count(*) AS uses,
       count(*) / sum(count(*)) OVER organization AS share
FROM ${customer_activity} c
JOIN users_actions a ON a.installation_id = c.installation_id AND a.id = c.action_id
GROUP BY c.installation_id, c.organization_id, c.action_id, a.name
WINDOW organization AS (PARTITION BY c.installation_id, c.organization_id)
QUALIFY position <= 5
