WITH used AS (
    SELECT *, strip_accents(lower(configuration_key)) AS folded_key,
           count(*) OVER (PARTITION BY configuration_key) AS uses
    FROM system_configuration
    WHERE configuration_key IS NOT NULL
)
SELECT folded_key, count(*) AS settings, count(subkey) AS with_subkey,
       count(DISTINCT configuration_key) AS spellings,
       first(configuration_key ORDER BY uses DESC, configuration_key) AS usual_spelling,
       count(DISTINCT (installation_id, research_group_id)) FILTER (research_group_id IS NOT NULL)
           AS group_count
FROM used
GROUP BY folded_key
