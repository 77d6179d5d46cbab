SELECT i.id AS installation_id,
       i.max_ual AS old_max_ual,
       if(h.max_id > i.max_ual, h.max_id, i.max_ual) AS new_max_ual,
       coalesce(h.max_id > i.max_ual, false) AS advanced
FROM installations i
LEFT JOIN (SELECT * FROM ${highest_log_ids} WHERE installation_id IN ${enabled_sources}) h
       ON h.installation_id = i.id
