"""DDL schemas for all input tables."""

DEPLOYMENTS = """
    deployment_id BIGINT, project_name STRING, project_abbr STRING, license_plate STRING,
    subscription_id STRING, tenant_id STRING, environment STRING, location STRING,
    location_abbr STRING, jumpbox_sku STRING, address_space ARRAY<STRING>,
    subnet_names ARRAY<STRING>, tags MAP<STRING, STRING>
"""

RESOURCE_CATALOG = """
    resource_key STRING, resource_type STRING, stage STRING, name_template STRING,
    group_template STRING, subnet_slot INT, depends_on ARRAY<STRING>,
    settings MAP<STRING, STRING>, property_templates MAP<STRING, STRING>
"""

RESOURCES = """
    deployment_id BIGINT, snapshot_id BIGINT, resource_key STRING, taken_at TIMESTAMP,
    resource_type STRING, name STRING, resource_group STRING, subscription_id STRING,
    scope STRING, environment STRING, location STRING, tags MAP<STRING, STRING>,
    properties MAP<STRING, STRING>, depends_on ARRAY<STRING>
"""

INVENTORY_FEED = """
    line_id BIGINT, deployment_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, payload STRING
"""

NETWORKS = """
    network_id BIGINT, name STRING, resource_group STRING, subscription_id STRING,
    address_space ARRAY<STRING>,
    subnets ARRAY<STRUCT<subnet_name: STRING, cidr: STRING, rule_set: STRING, managed: BOOLEAN>>
"""

TRAFFIC_RULES = """
    rule_set STRING, rule_name STRING, priority INT, direction STRING, access STRING,
    protocol STRING, src_prefix STRING, dst_prefix STRING, src_port_range STRING,
    dst_port_range STRING, dst_port_ranges ARRAY<STRING>
"""

FLOWS = """
    flow_id BIGINT, network_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, local_ip STRING,
    remote_ip STRING, peer_network_id BIGINT, direction STRING, protocol STRING, src_tag STRING,
    dst_tag STRING, src_port INT, dst_port INT, byte_count BIGINT, review_label STRING
"""

CONTROL_EVENTS = """
    seq BIGINT, ts TIMESTAMP, received_at TIMESTAMP, action STRING, actor_id STRING,
    subscription_id STRING, resource_group STRING, account STRING, ip STRING, lock_name STRING,
    lock_type STRING
"""

ACCESS_REQUESTS = """
    request_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, account STRING, ip STRING,
    service_tag STRING, object_id STRING, operation STRING
"""

BACKEND_RUNS = """
    run_id BIGINT, ts TIMESTAMP, account_type STRING, login_name STRING, caller_ip STRING,
    subscription_id STRING, resource_group STRING, account STRING, container STRING
"""

IDENTITIES = """
    object_id STRING, account_type STRING, login_name STRING, display_name STRING,
    license_plate STRING
"""

ROLE_GRANTS = "object_id STRING, role STRING, scope STRING, granted_at TIMESTAMP"

BACKEND_CONFIGS = """
    config_id BIGINT, deployment_id BIGINT, layer STRING, resource_group STRING, account STRING,
    container STRING, state_key STRING, directory_auth BOOLEAN
"""

SERVICE_TAGS = "range_id BIGINT, published_at TIMESTAMP, tag STRING, cidr STRING"

SCHEMAS_BY_TABLE = {
    "deployments": DEPLOYMENTS,
    "resource_catalog": RESOURCE_CATALOG,
    "resources": RESOURCES,
    "inventory_feed": INVENTORY_FEED,
    "networks": NETWORKS,
    "traffic_rules": TRAFFIC_RULES,
    "flows": FLOWS,
    "control_events": CONTROL_EVENTS,
    "access_requests": ACCESS_REQUESTS,
    "backend_runs": BACKEND_RUNS,
    "identities": IDENTITIES,
    "role_grants": ROLE_GRANTS,
    "backend_configs": BACKEND_CONFIGS,
    "service_tags": SERVICE_TAGS,
}
