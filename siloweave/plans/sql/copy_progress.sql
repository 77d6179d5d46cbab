SELECT max_ual, count(id) AS copied_rows, installation_id
FROM ${starting_watermarks} w
LEFT JOIN am_ual USING (installation_id)
GROUP BY installation_id, max_ual
