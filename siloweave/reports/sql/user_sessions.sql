SELECT installation_id, user_id, session_no, min(date) AS started_at, max(date) AS ended_at,
       count(*) AS actions,
       first(action_id ORDER BY date, id) AS entry_action_id,
       last(action_id ORDER BY date, id) AS exit_action_id
FROM ${session_events}
GROUP BY ALL
