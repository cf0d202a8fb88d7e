-- uses: each_request
SELECT request_id, account, object_id, lag(request_id) OVER history AS previous_request_id,
    lag(object_id) OVER history AS previous_object_id,
    epoch_us(ts) - lag(epoch_us(ts)) OVER history AS gap_micros
FROM each_request
WHERE operation = 'write' AND account IS NOT NULL AND object_id IS NOT NULL
WINDOW history AS (PARTITION BY account ORDER BY ts, request_id)
QUALIFY object_id <> previous_object_id AND gap_micros <= 60000000
