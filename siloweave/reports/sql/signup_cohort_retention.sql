WITH members AS (
    SELECT DISTINCT installation_id, id AS user_id,
           date_trunc('month', creation_date)::DATE AS cohort_month
    FROM app_users
    WHERE organization_id <> 15 AND creation_date IS NOT NULL
), sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
SELECT cohort_month, date_diff('month', cohort_month, date::DATE)::INTEGER AS month_offset,
       count(DISTINCT (installation_id, user_id)) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM sized
JOIN users_actions_log USING (installation_id, user_id)
WHERE date >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
