SELECT c.* FROM am_ual c JOIN installations i ON i.id = c.installation_id WHERE c.id > i.max_ual
