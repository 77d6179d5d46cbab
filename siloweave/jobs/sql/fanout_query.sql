SELECT * FROM organizations WHERE installation_id IN ${enabled_sources}
