WITH active AS (
    SELECT DISTINCT installation_id, user_id, date_trunc('month', date)::DATE AS month
    FROM ${user_events}
), present AS (
    SELECT *, month = min(month) OVER (PARTITION BY installation_id, user_id) AS is_new FROM active
), expected AS (
    SELECT installation_id, user_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active
    FROM active
)
SELECT installation_id, month,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_new IS NOT NULL AND was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lost_users
FROM present
FULL JOIN expected USING (installation_id, user_id, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY ALL
