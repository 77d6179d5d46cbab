SELECT id AS installation_id, max_ual FROM installations WHERE max_ual IS NOT NULL
