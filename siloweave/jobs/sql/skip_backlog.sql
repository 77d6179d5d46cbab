SELECT i.id AS installation_id, if(h.max_id > i.max_ual, h.max_id, i.max_ual) AS max_ual
FROM installations i
LEFT JOIN ${highest_log_ids} h ON h.installation_id = i.id
