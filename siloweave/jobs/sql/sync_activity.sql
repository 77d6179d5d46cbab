SELECT * FROM am_ual
UNION ALL
SELECT * FROM ${missing_delta} WHERE installation_id IN ${enabled_sources}
