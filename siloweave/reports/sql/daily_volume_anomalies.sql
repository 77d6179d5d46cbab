WITH used AS (SELECT DISTINCT installation_id, id, date::DATE AS day FROM ${recent_log}),
calendar AS (
    SELECT installation_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM used
    GROUP BY installation_id
), volume AS (
    SELECT installation_id, day, count(id) AS actions
    FROM calendar LEFT JOIN used USING (installation_id, day)
    GROUP BY ALL
)
SELECT v.installation_id, v.day, v.actions, avg(p.actions) AS baseline,
       stddev_samp(p.actions) AS spread,
       CASE WHEN min(p.actions) < max(p.actions) THEN (v.actions - baseline) / spread END AS score
FROM (SELECT *, day - 7 * unnest(range(1, 9))::INTEGER AS earlier FROM volume) v
JOIN volume p ON p.installation_id = v.installation_id AND p.day = v.earlier
GROUP BY v.installation_id, v.day, v.actions
HAVING count(*) = 8
