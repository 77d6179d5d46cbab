SELECT DISTINCT * FROM ${activity_delta}
