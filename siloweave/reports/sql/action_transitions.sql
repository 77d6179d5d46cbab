WITH steps AS (
    SELECT *, lag(action_id) OVER in_order AS from_action_id, lag(date) OVER in_order AS from_date
    FROM ${user_events}
    WHERE action_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY installation_id, user_id ORDER BY date, id)
)
SELECT installation_id, from_action_id, action_id AS to_action_id, count(*) AS transitions,
       count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY installation_id, from_action_id) AS probability
FROM steps
WHERE date <= from_date + INTERVAL 30 MINUTE
GROUP BY installation_id, from_action_id, action_id
