WITH used AS (
    SELECT DISTINCT *, isodow(date)::INTEGER AS weekday, hour(date)::INTEGER AS hour
    FROM users_actions_log
    WHERE date IS NOT NULL
), totals AS (SELECT installation_id, count(*) AS total FROM used GROUP BY ALL),
days AS (SELECT *, unnest(range(1, 8))::INTEGER AS weekday FROM totals),
hours AS (SELECT *, unnest(range(24))::INTEGER AS hour FROM days)
SELECT installation_id, weekday, hour, count(id) AS actions, count(DISTINCT user_id) AS user_count,
       count(id) / total AS share
FROM hours
LEFT JOIN used USING (installation_id, weekday, hour)
GROUP BY installation_id, weekday, hour, total
