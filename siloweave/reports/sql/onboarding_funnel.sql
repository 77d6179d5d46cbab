WITH typed AS (
    SELECT l.installation_id, l.user_id, l.date, lower(trim(a.action_type, ' ')) AS kind
    FROM users_actions_log l
    LEFT JOIN ${named_actions} a ON a.installation_id = l.installation_id AND a.id = l.action_id
), members AS (
    SELECT DISTINCT installation_id, id AS user_id, creation_date
    FROM app_users
    WHERE organization_id <> 15 AND creation_date IS NOT NULL
), starts AS (
    SELECT m.*, min(date) FILTER (date >= creation_date) AS started_at
    FROM members m LEFT JOIN typed USING (installation_id, user_id) GROUP BY ALL
), writes AS (
    SELECT s.*, min(date) FILTER (kind = 'write' AND date > started_at) AS wrote_at
    FROM starts s LEFT JOIN typed USING (installation_id, user_id) GROUP BY ALL
), transfers AS (
    SELECT w.*, min(date) FILTER (kind = 'transfer' AND date > wrote_at) AS transferred_at
    FROM writes w LEFT JOIN typed USING (installation_id, user_id) GROUP BY ALL
)
SELECT installation_id, year(creation_date)::INTEGER AS year, count(*) AS created,
       count(started_at) AS started, count(wrote_at) AS wrote, count(transferred_at) AS transferred,
       median((epoch_us(started_at) - epoch_us(creation_date)) // 1000000)::DOUBLE
           AS median_seconds_to_start
FROM transfers
GROUP BY ALL
