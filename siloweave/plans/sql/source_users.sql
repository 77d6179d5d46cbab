SELECT * FROM ${user_list} WHERE installation_id IN ${enabled_sources}
