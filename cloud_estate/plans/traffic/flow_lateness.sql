-- uses: each_flow
WITH horizons AS (
    SELECT ts, max(ts) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS horizon
    FROM each_flow
)
SELECT CAST(ts AS DATE) AS flow_date, wait_minutes, count(*) AS flow_count,
    count(*) FILTER (horizon >= date_trunc('hour', ts) + to_minutes(60 + wait_minutes))
        AS lost_count
FROM horizons, unnest([0, 10, 60, 360, 1440]) waits(wait_minutes)
GROUP BY ALL
