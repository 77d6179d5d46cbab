WITH refreshes AS (
    SELECT *, row_number() OVER in_time AS refresh_no, lead(refreshed_at) OVER in_time AS next_refresh
    FROM (SELECT DISTINCT installation_id, refreshed_at FROM user_snapshots)
    WINDOW in_time AS (PARTITION BY installation_id ORDER BY refreshed_at)
), listings AS (
    SELECT DISTINCT installation_id, id AS user_id, organization_id, role AS user_role,
           is_adminisrator AS admin, active, create_research_group AS create_rg, varieties,
           refreshed_at, refresh_no, next_refresh
    FROM user_snapshots JOIN refreshes USING (installation_id, refreshed_at)
), runs AS (
    SELECT *, refresh_no - row_number() OVER (
               PARTITION BY installation_id, user_id, organization_id, user_role, admin, active,
                            create_rg, varieties ORDER BY refresh_no) AS run
    FROM listings
), versions AS (
    SELECT installation_id, user_id,
           (row_number() OVER (PARTITION BY installation_id, user_id
                               ORDER BY min(refreshed_at)))::INT AS version,
           organization_id, user_role, admin, active, create_rg, varieties,
           min(refreshed_at) AS valid_from, last(next_refresh ORDER BY refresh_no) AS valid_to
    FROM runs
    GROUP BY installation_id, user_id, organization_id, user_role, admin, active, create_rg,
             varieties, run
)
SELECT v.*,
       (SELECT count(DISTINCT l.id) FROM users_actions_log l
        WHERE l.installation_id = v.installation_id AND l.user_id = v.user_id AND l.date IS NOT NULL
          AND (v.version = 1 OR l.date >= v.valid_from)
          AND (v.valid_to IS NULL OR l.date < v.valid_to)) AS actions
FROM versions v
