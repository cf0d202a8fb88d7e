SELECT deployment_id, field, value, reason
FROM deployments, LATERAL (VALUES
    ('subscription_id', NULL, 'required', subscription_id IS NULL),
    ('tenant_id', NULL, 'required', tenant_id IS NULL),
    ('address_space', NULL, 'required', address_space IS NULL),
    ('subnet_names', NULL, 'required', subnet_names IS NULL),
    ('environment', environment, 'not_allowed', environment NOT IN ('dev', 'test', 'prod')),
    ('location', location, 'not_allowed', location NOT IN ('Canada Central', 'Canada East')),
    ('location_abbr', location_abbr, 'not_allowed', location_abbr NOT IN ('ca', 'ce'))
) checks(field, value, reason, violated)
WHERE violated
