-- The valid blocks of each network's address space.
-- uses: blocks
SELECT *
FROM (SELECT network_id, unnest(address_space) AS written FROM networks)
JOIN blocks USING (written)
