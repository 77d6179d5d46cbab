WITH wanted AS (SELECT DISTINCT * FROM ${qualifying_log})
SELECT w.*,
       if(bool_or(c.user_id IS DISTINCT FROM w.user_id OR c.date IS DISTINCT FROM w.date
                  OR c.action_id IS DISTINCT FROM w.action_id), 'updated', 'kept') AS outcome
FROM wanted w
JOIN am_ual c ON c.installation_id = w.installation_id AND c.id = w.id
GROUP BY ALL
UNION ALL
SELECT w.*, 'inserted'
FROM (SELECT * FROM wanted ANTI JOIN am_ual USING (installation_id, id)) w
JOIN installations i ON i.id = w.installation_id AND w.id <= i.max_ual
UNION ALL
SELECT DISTINCT *, 'history' FROM am_ual ANTI JOIN users_actions_log USING (installation_id, id)
