WITH known AS (
    SELECT installation_id, table_name, lower(trim(column_name, ' ')) AS column_name,
           min(lower(trim(column_type, ' '))) AS column_type, true AS is_listed
    FROM source_columns GROUP BY 1, 2, 3
), expected AS (
    SELECT s.installation_id, m.* EXCLUDE (installation_id)
    FROM ${enabled_sources} s, known m WHERE m.installation_id = 0
), present AS (
    FROM known SEMI JOIN expected USING (installation_id, table_name)
)
SELECT installation_id, table_name, column_name,
       CASE WHEN p.is_listed IS NULL THEN 'missing' WHEN e.is_listed IS NULL THEN 'extra'
            WHEN e.column_type <> p.column_type THEN 'type' END AS drift,
       e.column_type AS expected_type, p.column_type AS found_type
FROM expected e FULL JOIN present p USING (installation_id, table_name, column_name)
WHERE drift IS NOT NULL
