-- The installations that the jobs work on.
SELECT DISTINCT try_cast(installation_id AS BIGINT) AS installation_id
FROM source_registry
WHERE "connect" = '1' AND host <> '' AND port <> '' AND "user" <> ''
  AND regexp_full_match(source_registry.installation_id, '[0-9]{1,9}')
