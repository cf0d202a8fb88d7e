-- uses: expand_grants
SELECT *, NOT EXISTS (
    FROM role_grants WHERE object_id = w.object_id AND scope = w.scope AND contains(role, w.role)
) AS missing_by_substring
FROM (FROM expand_grants EXCEPT SELECT object_id, role, scope FROM role_grants) w
