-- The due log rows that the consolidated activity lacks, once each.
SELECT DISTINCT * FROM ${activity_delta} d ANTI JOIN am_ual USING (installation_id, id)
