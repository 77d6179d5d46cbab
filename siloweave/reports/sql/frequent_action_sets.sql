WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY installation_id, user_id, date::DATE) AS basket,
           action_id
    FROM ${user_events}
    WHERE action_id IS NOT NULL
), pairs AS (
    SELECT basket, a.action_id || ',' || b.action_id AS action_ids, b.action_id
    FROM held a JOIN held b USING (basket) WHERE b.action_id > a.action_id
), triples AS (
    SELECT basket, a.action_ids || ',' || b.action_id AS action_ids, b.action_id
    FROM pairs a JOIN held b USING (basket) WHERE b.action_id > a.action_id
), quadruples AS (
    SELECT basket, a.action_ids || ',' || b.action_id AS action_ids, b.action_id
    FROM triples a JOIN held b USING (basket) WHERE b.action_id > a.action_id
)
SELECT action_ids, count(*) AS baskets, count(*) / (SELECT max(basket) FROM held) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY action_ids
HAVING 100 * count(*) >= (SELECT max(basket) FROM held)
