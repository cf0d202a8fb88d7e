-- uses: missing_grants
SELECT object_id, role, scope, 'existing' AS origin,
    min(granted_at) AT TIME ZONE 'UTC' AS granted_at
FROM role_grants
GROUP BY object_id, role, scope
UNION ALL
SELECT object_id, role, scope, 'added', NULL FROM missing_grants WHERE role = 'Contributor'
