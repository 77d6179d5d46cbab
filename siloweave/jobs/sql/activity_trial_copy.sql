SELECT *
FROM (SELECT DISTINCT * FROM ${activity_tail})
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY id) <= 100
