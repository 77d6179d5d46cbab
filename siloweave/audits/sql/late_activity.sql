WITH dated AS (
    SELECT installation_id, id, date,
           max(date) OVER (PARTITION BY installation_id ORDER BY id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM (SELECT DISTINCT * FROM users_actions_log WHERE date IS NOT NULL)
)
SELECT *, (epoch_us(latest_before) - epoch_us(date)) // 86400000000 AS days_late
FROM dated
WHERE date + INTERVAL 24 HOUR < latest_before
