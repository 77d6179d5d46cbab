WITH marks AS (SELECT id AS installation_id, max_ual FROM installations),
pending AS (
    SELECT installation_id, count(DISTINCT id) AS n, min(date) AS oldest
    FROM users_actions_log LEFT JOIN marks USING (installation_id)
    WHERE max_ual IS NULL OR id > max_ual
    GROUP BY ALL
), copied AS (SELECT installation_id, max(id) AS copied_max_id FROM am_ual GROUP BY ALL)
SELECT installation_id, max_ual, max_id AS log_max_id, copied_max_id,
       coalesce(n, 0) AS pending_rows, oldest AS oldest_pending,
       CASE WHEN max_ual IS NULL THEN 'no_watermark'
            WHEN max_id IS NULL THEN 'empty_log'
            WHEN max_id < max_ual THEN 'log_shrunk'
            WHEN copied_max_id > max_ual THEN 'interrupted'
            WHEN n > 0 THEN 'behind'
            ELSE 'current' END AS state
FROM marks
FULL JOIN ${highest_log_ids} h USING (installation_id)
FULL JOIN copied USING (installation_id)
LEFT JOIN pending USING (installation_id)
