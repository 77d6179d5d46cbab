SELECT * FROM ${published_catalog}
