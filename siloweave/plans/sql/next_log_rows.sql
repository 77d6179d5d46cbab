SELECT *
FROM (SELECT DISTINCT * FROM ${activity_delta})
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY id) <= 100
