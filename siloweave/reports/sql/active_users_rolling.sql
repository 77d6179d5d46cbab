WITH visits AS (SELECT DISTINCT installation_id, user_id, date::DATE AS day FROM ${user_events})
SELECT d.installation_id, d.day,
       count(DISTINCT v.user_id) FILTER (v.day = d.day) AS daily_users,
       count(DISTINCT v.user_id) FILTER (v.day >= d.day - 6) AS weekly_users,
       count(DISTINCT v.user_id) AS monthly_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT installation_id, day FROM visits) d
JOIN visits v ON v.installation_id = d.installation_id AND v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.installation_id, d.day
