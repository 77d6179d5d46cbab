SELECT *, 7::BIGINT AS installation_id FROM installations
