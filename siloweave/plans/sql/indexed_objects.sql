SELECT row_number() OVER (ORDER BY installation_id, id) - 1 AS index, * FROM base_objects
