-- uses: each_request
SELECT request_id,
    CASE
        WHEN received_at < TIMESTAMP '2025-03-10' THEN 1
        WHEN received_at < TIMESTAMP '2025-03-17' THEN 2
        WHEN received_at < TIMESTAMP '2025-03-24' THEN 3
        ELSE 4
    END AS run_number,
    ts, received_at, account, ip, operation
FROM each_request
