-- uses: check_access, each_request
WITH marked AS (
    SELECT c.*, ts, row_number() OVER history AS turn,
        NOT allowed AND NOT lag(allowed, 1, true) OVER history
            AND ts <= lag(ts) OVER history + INTERVAL 10 MINUTE AS continues
    FROM check_access c JOIN each_request USING (request_id)
    WHERE c.account IS NOT NULL AND c.ip IS NOT NULL
    WINDOW history AS (PARTITION BY c.account, c.ip ORDER BY ts, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY account, ip ORDER BY turn) AS run,
        max(if(allowed, turn, 0)) OVER (PARTITION BY account, ip) AS last_allowed
    FROM marked
)
SELECT account, ip, arg_min(request_id, turn) AS first_request_id, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS request_count, last_allowed > max(turn) AS later_allowed
FROM numbered
WHERE NOT allowed
GROUP BY account, ip, run, last_allowed
HAVING request_count >= 5
