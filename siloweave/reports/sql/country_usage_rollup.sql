WITH used AS (
    SELECT a.*, lower(trim(o.country, ' ')) AS country, year(date)::INTEGER AS year
    FROM ${customer_activity} a
    JOIN ${organization_list} o USING (installation_id, organization_id)
    WHERE o.country IS NOT NULL
)
SELECT CASE grouping(country, year) WHEN 0 THEN 'year' WHEN 1 THEN 'country' ELSE 'total' END
           AS level,
       country, year, count(*) AS actions,
       count(DISTINCT (installation_id, user_id)) AS active_users,
       count(DISTINCT (installation_id, organization_id)) AS active_organizations
FROM used
GROUP BY ROLLUP (country, year)
HAVING count(*) > 0
