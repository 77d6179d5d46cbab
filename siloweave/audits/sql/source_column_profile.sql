WITH cells AS (
    SELECT 'users_actions_log' AS table_name, installation_id,
           unnest(['user_id', 'date', 'action_id']) AS column_name,
           unnest([user_id::VARCHAR, date::VARCHAR, action_id::VARCHAR]) AS cell
    FROM users_actions_log
    UNION ALL
    SELECT 'app_users', installation_id,
           unnest(['organization_id', 'name', 'role', 'creation_date', 'active']),
           unnest([organization_id::VARCHAR, name, role, creation_date::VARCHAR, active::VARCHAR])
    FROM app_users
), counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, installation_id, sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_rows,
       count(cell) AS distinct_values,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows
FROM counted
GROUP BY ALL
