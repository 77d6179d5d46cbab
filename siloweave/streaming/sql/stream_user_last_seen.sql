SELECT installation_id, user_id, min(date) OVER account AS first_seen,
       date AS last_seen, id AS last_id, action_id AS last_action_id
FROM ${user_events}
WINDOW account AS (PARTITION BY installation_id, user_id)
QUALIFY row_number() OVER (account ORDER BY date DESC, id DESC) = 1
