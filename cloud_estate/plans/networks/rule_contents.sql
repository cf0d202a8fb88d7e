-- What each rule set does, without names and priorities.
-- uses: rule_intervals
SELECT DISTINCT rule_set, direction, access, protocol, src_prefix, dst_prefix, src_first, src_last,
    dst_first, dst_last
FROM rule_intervals
