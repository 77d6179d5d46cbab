WITH sources AS ${enabled_sources}
SELECT installation_id, 'users' AS step, 'loaded' AS status, count(u.id) AS row_count
FROM sources LEFT JOIN app_users u USING (installation_id)
GROUP BY installation_id
UNION ALL
SELECT installation_id, 'organizations', 'loaded', count(o.organization_id)
FROM sources LEFT JOIN ${organization_list} o USING (installation_id)
GROUP BY installation_id
UNION ALL
SELECT installation_id, 'activity',
       if(max_ual IS NULL, 'skipped', 'loaded'), if(max_ual IS NULL, NULL, count(DISTINCT d.id))
FROM sources
LEFT JOIN ${starting_watermarks} w USING (installation_id)
LEFT JOIN ${activity_delta} d USING (installation_id)
GROUP BY installation_id, max_ual
