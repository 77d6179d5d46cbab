-- The master's visible actions, or nothing if a name is too long.
SELECT row_number() OVER (ORDER BY id) - 1 AS index, *
FROM ${action_catalog}
WHERE installation_id = 0
QUALIFY coalesce(max(length(name)) OVER (), 0) <= 255
