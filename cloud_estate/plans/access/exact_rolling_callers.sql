-- The true numbers behind the estimates of weekly callers.
-- uses: each_request
WITH calls AS (
    SELECT account, ip, CAST(ts AS DATE) AS request_date
    FROM each_request WHERE account IS NOT NULL AND ip IS NOT NULL
)
SELECT account, request_date, count(*) AS request_count, (
    SELECT count(DISTINCT ip) FROM calls
    WHERE account = c.account AND request_date BETWEEN c.request_date - 6 AND c.request_date
) AS callers_7d
FROM calls c
GROUP BY account, request_date
