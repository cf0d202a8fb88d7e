-- Which granted scopes reach which scopes of current resources. The scopes below `s` are those from
-- `s/` up to `s0`, because `0` is the character after the slash.
-- uses: current_inventory
WITH granted AS (SELECT DISTINCT scope FROM role_grants),
existing AS (SELECT DISTINCT scope AS reached FROM current_inventory)
SELECT * FROM granted JOIN existing ON reached = scope
UNION ALL
SELECT * FROM granted JOIN existing ON reached >= scope || '/' AND reached < scope || '0'
