-- All installations, or nothing if a name is too long.
SELECT row_number() OVER (ORDER BY id) - 1 AS index, *
FROM ${installation_list}
QUALIFY coalesce(max(length(name)) OVER (), 0) <= 255
