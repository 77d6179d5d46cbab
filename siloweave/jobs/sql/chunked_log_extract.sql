SELECT chunk_size, installation_id, source_row // chunk_size AS chunk_no,
       min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM (SELECT *, unnest([100000, 1000])::BIGINT AS chunk_size FROM ${numbered_log})
GROUP BY ALL
