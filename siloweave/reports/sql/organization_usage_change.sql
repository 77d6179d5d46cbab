WITH used AS (
    SELECT installation_id, organization_id, date_trunc('quarter', date)::DATE AS quarter
    FROM ${customer_activity}
), both_quarters AS (
    SELECT *, true AS is_current FROM used
    UNION ALL
    SELECT installation_id, organization_id, (quarter + INTERVAL 3 MONTH)::DATE, false FROM used
)
SELECT installation_id, organization_id, quarter,
       count(*) FILTER (is_current) AS actions,
       count(*) FILTER (NOT is_current) AS previous_actions,
       (actions - previous_actions) / nullif(previous_actions, 0) AS growth
FROM both_quarters
WHERE quarter <= (SELECT max(quarter) FROM used)
GROUP BY installation_id, organization_id, quarter
