WITH used AS (
    SELECT *, date_trunc('month', date)::DATE AS month,
           count(*) OVER (PARTITION BY installation_id, user_id, date_trunc('month', date)) AS own
    FROM ${customer_activity}
)
SELECT installation_id, organization_id, month, count(*) AS actions,
       count(DISTINCT user_id) AS active_users, count(DISTINCT date::DATE) AS active_days,
       count(DISTINCT action_id) AS distinct_actions, max(own) / count(*) AS busiest_user_share
FROM used
GROUP BY ALL
