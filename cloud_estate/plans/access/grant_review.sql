-- uses: scope_reach
WITH reviewed AS (
    SELECT DISTINCT object_id, role, scope,
        object_id NOT IN (SELECT object_id FROM identities) AS unknown_identity,
        scope NOT IN (SELECT scope FROM scope_reach) AS dead_scope,
        (
            SELECT arg_min(scope, length(scope)) FROM role_grants
            WHERE object_id = g.object_id AND role = g.role AND starts_with(g.scope, scope || '/')
        ) AS covered_by
    FROM role_grants g
    WHERE role IS NOT NULL
)
SELECT * FROM reviewed WHERE unknown_identity OR dead_scope OR covered_by IS NOT NULL
