SELECT row_number() OVER (ORDER BY installation_id, user_id) - 1 AS index, * FROM ${source_users}
