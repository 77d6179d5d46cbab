SELECT DISTINCT *
FROM ${qualifying_log} q
ANTI JOIN am_ual USING (installation_id, id)
WHERE id > 0
  AND installation_id IN ${enabled_sources}
  AND installation_id NOT IN (SELECT id FROM installations WHERE max_ual IS NOT NULL)
