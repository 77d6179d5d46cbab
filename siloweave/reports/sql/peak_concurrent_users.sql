WITH used AS ${user_events}, counted AS (
    SELECT t.installation_id, t.date, count(DISTINCT u.user_id) AS online
    FROM (SELECT DISTINCT installation_id, date FROM used) t
    JOIN used u
      ON u.installation_id = t.installation_id
     AND u.date <= t.date AND u.date > t.date - INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT installation_id, date_trunc('month', date)::DATE AS month, max(online) AS peak_users,
       first(date ORDER BY online DESC, date) AS peak_at
FROM counted
GROUP BY ALL
