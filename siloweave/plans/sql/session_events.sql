-- Each log row that has a user and a date, once, with the number of its session.
SELECT * EXCLUDE (opens),
       (sum(opens) OVER (PARTITION BY installation_id, user_id ORDER BY date, id))::BIGINT
           AS session_no
FROM (
    SELECT *, if(date <= lag(date) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM ${user_events}
    WINDOW in_order AS (PARTITION BY installation_id, user_id ORDER BY date, id)
)
