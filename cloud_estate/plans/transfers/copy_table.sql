SELECT flow_id, network_id, ts AT TIME ZONE 'UTC' AS event_time, remote_ip AS source_ip,
    local_ip AS target_ip, dst_port AS target_port, byte_count
FROM flows
WHERE direction = 'Inbound' AND src_tag = 'Internet'
