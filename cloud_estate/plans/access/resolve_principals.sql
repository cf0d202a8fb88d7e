WITH directory AS (
    SELECT account_type, login_name, min(object_id) AS object_id
    FROM identities WHERE account_type IN ('user', 'servicePrincipal') GROUP BY ALL
)
SELECT run_id, account_type, login_name,
    CASE
        WHEN coalesce(account_type, '') = '' THEN 'not_logged_in'
        WHEN account_type NOT IN ('user', 'servicePrincipal') THEN 'unsupported_type'
        WHEN object_id IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    object_id
FROM backend_runs LEFT JOIN directory USING (account_type, login_name)
