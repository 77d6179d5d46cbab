WITH steps AS (
    SELECT installation_id, id + 1 AS start,
           coalesce(lead(id) OVER (PARTITION BY installation_id ORDER BY id) - id - 1, 0) AS size
    FROM (SELECT DISTINCT installation_id, id FROM users_actions_log)
)
SELECT installation_id, count(*) AS id_count, count(*) FILTER (size > 0) AS gaps,
       sum(size)::BIGINT AS missing_ids, max(size) AS longest_gap,
       first(start ORDER BY size DESC, start) FILTER (size > 0) AS longest_gap_start
FROM steps
GROUP BY installation_id
