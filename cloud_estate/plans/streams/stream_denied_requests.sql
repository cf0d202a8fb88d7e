-- uses: check_access, each_request
SELECT request_id, ts, r.account, r.ip, reason
FROM check_access JOIN each_request r USING (request_id)
WHERE NOT allowed
