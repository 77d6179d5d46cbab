WITH RECURSIVE customers AS (
    SELECT installation_id, id AS organization_id, [installation_id, id] AS node, name
    FROM organizations
    WHERE id <> 15
), tokens AS (
    SELECT node, 'name' AS kind, lower(trim(name, ' ')) AS token FROM customers
    UNION
    SELECT node, 'login', lower(trim(u.name, ' '))
    FROM customers JOIN app_users u USING (installation_id, organization_id)
), links AS (
    SELECT DISTINCT a.node, b.node AS other
    FROM tokens a JOIN tokens b USING (kind, token)
    WHERE token <> ''
), reached (node, origin) AS (
    SELECT node, node FROM customers
    UNION
    SELECT l.other, r.origin FROM reached r JOIN links l ON l.node = r.node WHERE l.other > r.origin
)
SELECT node[1] AS installation_id, node[2] AS organization_id,
       lowest[1] AS cluster_installation_id, lowest[2] AS cluster_organization_id,
       count(*) OVER (PARTITION BY lowest) AS cluster_size
FROM (SELECT node, min(origin) AS lowest FROM reached GROUP BY node)
