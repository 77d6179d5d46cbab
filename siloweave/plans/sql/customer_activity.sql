-- Each qualifying log row once, with its user's organization.
SELECT DISTINCT *
FROM ${qualifying_log} q
JOIN ${customer_accounts} c USING (installation_id, user_id)
