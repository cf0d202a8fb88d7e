-- Every valid address that the tables hold, alone or in a block, with its number.
WITH texts(address) AS (
    SELECT unnest([local_ip, remote_ip]) FROM flows
    UNION SELECT caller_ip FROM backend_runs
    UNION SELECT split_part(unnest(address_space), '/', 1) FROM networks
    UNION SELECT split_part(unnest(subnets).cidr, '/', 1) FROM networks
), parsed AS (
    SELECT address, [TRY_CAST(part AS BIGINT) FOR part IN string_split(address, '.')] AS octets
    FROM texts
    WHERE regexp_full_match(address, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
)
SELECT address, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS number
FROM parsed
WHERE list_max(octets) <= 255
