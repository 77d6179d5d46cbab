SELECT research_group_id, configuration_key, subkey, installation_id
FROM system_configuration
WHERE lower(strip_accents(configuration_key)) = 'inheritance'
