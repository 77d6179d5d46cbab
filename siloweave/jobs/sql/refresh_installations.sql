SELECT * FROM ${published_installations}
