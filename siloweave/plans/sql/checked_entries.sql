-- Every registry entry with its defaults filled in and its status.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(installation_id, '[0-9]{1,9}')
                THEN installation_id::BIGINT END AS source_id,
           coalesce(host <> '' AND port <> '' AND "user" <> '', false) AS is_complete,
           coalesce(nullif(name, ''), 'Default') AS label
    FROM source_registry
)
SELECT entry_no,
       source_id AS installation_id,
       label AS name,
       label || '_' || coalesce(nullif(e.installation_id, ''), '0') AS full_name,
       coalesce(ssh_host <> '', false) AS is_ssh,
       CASE WHEN NOT is_complete THEN 'missing_field'
            WHEN source_id IS NULL THEN 'bad_id'
            WHEN "connect" IS DISTINCT FROM '1' THEN 'disabled'
            WHEN EXISTS (SELECT 1 FROM parsed p
                         WHERE p.source_id = e.source_id AND p.entry_no < e.entry_no
                           AND p.is_complete AND p."connect" = '1') THEN 'duplicate'
            ELSE 'enabled' END AS status
FROM parsed e
