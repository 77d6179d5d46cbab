SELECT * FROM am_ual UNION ALL SELECT * FROM ${activity_tail}
