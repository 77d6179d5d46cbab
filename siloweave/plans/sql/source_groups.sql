SELECT * FROM research_groups WHERE installation_id IN ${enabled_sources}
