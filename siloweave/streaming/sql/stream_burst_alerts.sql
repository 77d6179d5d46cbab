SELECT installation_id, user_id, date_trunc('minute', date) AS minute_start,
       count(*) AS actions, min(id) AS first_id
FROM ${user_events}
GROUP BY ALL
HAVING count(*) >= 20
