SELECT * EXCLUDE (max_ual) FROM ${pending_log}
