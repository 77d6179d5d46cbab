SELECT l.*,
       EXISTS (SELECT 1 FROM am_ual c WHERE c.installation_id = l.installation_id AND c.id = l.id)
           AS copied
FROM (SELECT DISTINCT * FROM users_actions_log WHERE date IS NOT NULL) l
QUALIFY row_number() OVER (
    PARTITION BY installation_id, year(date) ORDER BY sha256(installation_id || ':' || id)
) <= 50
