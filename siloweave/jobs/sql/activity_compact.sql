SELECT *, count(*) OVER (PARTITION BY installation_id, id) AS copies
FROM am_ual
QUALIFY row_number() OVER (
    PARTITION BY installation_id, id
    ORDER BY date DESC NULLS LAST, user_id DESC NULLS LAST, action_id DESC NULLS LAST
) = 1
