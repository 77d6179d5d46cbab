WITH sessions AS (
    SELECT installation_id, user_id,
           (epoch_us(max(date)) - epoch_us(min(date))) // 1000000 AS seconds
    FROM ${session_events}
    GROUP BY installation_id, user_id, session_no
)
SELECT installation_id, user_id, count(*) AS sessions, sum(seconds)::BIGINT AS total_seconds,
       max(seconds) AS longest_seconds
FROM sessions
GROUP BY ALL
