WITH added AS (SELECT installation_id, count(*) AS n FROM ${missing_delta} GROUP BY ALL),
earlier AS (SELECT installation_id, count(*) AS n FROM am_ual GROUP BY ALL)
SELECT installation_id,
       coalesce(added.n, 0) AS rows_added,
       coalesce(added.n, 0) + coalesce(earlier.n, 0) AS total_rows,
       greatest(w.max_ual, h.max_id) AS max_ual
FROM ${enabled_sources} s
JOIN ${starting_watermarks} w USING (installation_id)
LEFT JOIN ${highest_log_ids} h USING (installation_id)
LEFT JOIN added USING (installation_id)
LEFT JOIN earlier USING (installation_id)
