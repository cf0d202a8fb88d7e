"""Generate a small synthetic cloud estate full of edge cases for the tests.

Values have low cardinality, so keys collide, timestamps tie, ranges touch and graphs have cycles.
Nullable columns are often null, and the logs contain duplicate rows.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import at

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\r\nlines\n",
    "Équipe 🌲",
    "\\N",
    "100%s",
    "￮",
]
LICENSE_PLATES = ["aa", "bb", "cc", "000000"]
ENVIRONMENTS = ["dev", "test", "prod"]
SUBSCRIPTIONS = ["s1", "s2"]
GROUPS = ["g", "g2", "rg-app-dev-ca"]
ACCOUNTS = ["st1", "st2", "kv1", "ST1", "g"]
CALLER_IPS = ["192.0.2.1", "192.0.2.2", " 192.0.2.1", ""]
OBJECT_IDS = [f"id{index}" for index in range(10)]
ACCOUNT_TYPES = ["user", "servicePrincipal"] * 2 + ["managedIdentity"]
TAGS = ["Internet", "VirtualNetwork"]
RULE_SETS = ["AzureBastionSubnet", "core", "web", "db", "legacy"]
SUBNET_NAMES = [
    "core",
    "data",
    "security",
    "AzureBastionSubnet",
    "AzureBastionSubnet",
    "Core",
    "é",
]
PORTS = [0, 22, 22, 23, 80, 443, 1433, 3389, 8080, 65535]
PORT_SPECS = [
    "*",
    "22",
    " 80 ",
    "0-65535",
    "0-22",
    "23-443",
    "444-65535",
    "3389",
    "00080",
    "20-90",
]
INVALID_PORT_SPECS = [
    "90-80",
    "80,443",
    "65536",
    "",
    "22\n",
    "8 0",
    "２２",
    "-1",
    "1-2-3",
    "000022",
]
INVALID_IP_ADDRESSES = [
    "10.0.0.01",
    "10.0.0.1\n",
    " 10.0.0.1",
    "10.0.0.256",
    "::1",
    "10.0.0",
    "10.0.0.９",
]
INVALID_CIDR_BLOCKS = [
    "10.0.0.0/33",
    "10.0.0.0/024",
    "10.0.0.0",
    "fd00::/8",
    "10.0.0.0/24 ",
    "10.0.0.0/-1",
]
STATE_ROLE = "Storage Blob Data Contributor"
ROLES = [
    "Contributor",
    "Contributor Plus",
    "contributor",
    STATE_ROLE,
    f"Old {STATE_ROLE}",
]
PROPERTY_VALUES = {
    "default-action": ["Deny", "Deny", "Allow"],
    "bypass": ["AzureServices", "None"],
    "network_acls.default_action": ["Deny", "Allow"],
    "network_acls.bypass": ["AzureServices"],
    "public": ["false", "False"],
    "account": ACCOUNTS,
}


def _make_catalog_entry(
    resource_key: str, stage: str, name_template: str, **overrides
) -> dict:
    return {
        "resource_key": resource_key,
        "resource_type": resource_key.split(".")[0],
        "stage": stage,
        "name_template": name_template,
        "group_template": "rg-{p}-{e}-{l}",
        "depends_on": [],
        "settings": {},
        "property_templates": {},
    } | overrides


CATALOG = [
    _make_catalog_entry("rg.main", "platform", "rg-{p}-{e}-{l}"),
    _make_catalog_entry(
        "adf", "platform", "ADF-{p}-100%-{x}-{{e}}", settings={"public": "false"}
    ),
    _make_catalog_entry(
        "kv",
        "platform",
        "kv-{p}{t}",
        settings={
            "network_acls.default_action": "Deny",
            "tenant": "fixed",
            "unset": None,
        },
        property_templates={"tenant": "{t}", "size": "{s}/{n}"},
    ),
    _make_catalog_entry("kv.spare", "other", "kv-{p}{t}", settings={"public": "true"}),
    _make_catalog_entry(
        "subnet.data", "platform", "data", subnet_slot=1, depends_on=["vnet"]
    ),
    _make_catalog_entry(
        "storage", "backend", "st{p}", settings={"default-action": "Deny"}
    ),
    _make_catalog_entry(
        "container", "backend", "tfstate", settings={"public-access": "off"}
    ),
]
RESOURCE_KEYS = [entry["resource_key"] for entry in CATALOG] + [
    "vm.a",
    "vm.é",
    "storage.x",
    "rg.b",
]


class EdgeCaseEstateGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "deployments": [self.deployment(index) for index in range(40)],
            "resource_catalog": CATALOG,
            "resources": self.repeated(self.resources()),
            "inventory_feed": self.log("line_id", 300, self.feed_line),
            "networks": [self.network(index) for index in range(24)],
            "traffic_rules": [self.rule(index) for index in range(90)],
            "flows": self.log("flow_id", 2500, self.flow),
            "control_events": self.log("seq", 700, self.control_event),
            "access_requests": self.log("request_id", 2000, self.request),
            "backend_runs": [self.backend_run(index) for index in range(150)],
            "identities": [self.identity(object_id) for object_id in OBJECT_IDS[:-2]],
            "role_grants": self.repeated([self.grant() for _ in range(90)]),
            "backend_configs": [self.backend_config(index) for index in range(110)],
            "service_tags": [self.published_range(index) for index in range(20)],
        }

    def pick(self, values: list, rare_values: list | None = None):
        """Return a random element of `values`, or occasionally None or one of `rare_values`."""
        if self.random.random() < 0.1:
            return self.random.choice(
                self.random.choice([[None], rare_values or [None]])
            )
        return self.random.choice(values)

    def some(self, make_item, max_length: int) -> list | None:
        return self.pick(
            [[make_item() for _ in range(self.random.randint(0, max_length))]]
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def instant(self) -> datetime:
        choice = self.random.choice
        return at(
            days=choice([0, 7, 14, 20, 21, 21, 27]),
            minutes=choice([0, 0, 1, 10, 11, 20, 30, 60, 70, 130]),
            microseconds=choice([0, 0, 0, 1, -1]),
        )

    def log(self, id_column: str, count: int, make_row) -> list[dict]:
        rows = []
        for row_id in self.random.sample(range(-5, 2 * count), count):
            row = {id_column: row_id, "ts": self.instant()} | make_row()
            delay = timedelta(minutes=self.random.choice([0, 0, 1, 70, 3000, 15000]))
            rows.append(row | {"received_at": row["ts"] + delay})
        return self.repeated(rows)

    def address(self) -> str | None:
        hosts = (0, 31, 32, 64, 127, 200, 255)
        return self.pick([f"10.0.0.{host}" for host in hosts], INVALID_IP_ADDRESSES)

    def block(self) -> str | None:
        host = self.random.choice([0, 7, 32, 64, 128, 192, 255])
        prefix_length = self.random.choice([24, 24, 25, 26, 26, 27, 30, 31, 32])
        boundary_cidrs = ["0.0.0.0/0", "255.255.255.255/30", "10.0.1.0/24"]
        return self.pick(
            [f"10.0.0.{host}/{prefix_length}"], INVALID_CIDR_BLOCKS + boundary_cidrs
        )

    def tags(self) -> dict | None:
        keys = self.random.sample(["owner", "owner-2", "é"], self.random.randint(0, 2))
        return self.pick([{key: self.pick(["x"], EDGE_CASE_STRINGS) for key in keys}])

    def properties(self) -> dict | None:
        keys = self.random.sample(sorted(PROPERTY_VALUES), 5)
        return self.pick([{key: self.pick(PROPERTY_VALUES[key]) for key in keys}])

    def scope(self) -> str:
        choice = self.random.choice
        segments = [
            f"/subscriptions/{choice(SUBSCRIPTIONS)}",
            f"/resourceGroups/{choice(GROUPS[:2])}",
            f"/providers/Microsoft.Storage/storageAccounts/{choice(ACCOUNTS[:2])}",
        ]
        depth = choice([0, 1, 1, 2, 2, 3, 3, 3, 3])
        return "".join(segments[:depth]) + choice([""] * 8 + ["/", "//x"])

    def deployment(self, deployment_id: int) -> dict:
        return {
            "deployment_id": deployment_id,
            "project_name": self.pick(EDGE_CASE_STRINGS),
            "project_abbr": self.pick(
                ["app", "app", "APP", "É", "é", "{e}", "%s$1\\", ""]
            ),
            "license_plate": self.pick(LICENSE_PLATES),
            "subscription_id": self.pick(SUBSCRIPTIONS, [""]),
            "tenant_id": self.pick(["t"], ["{p}"]),
            "environment": self.pick(ENVIRONMENTS, ["Prod", "dev ", ""]),
            "location": self.pick(["Canada Central", "Canada East"], ["eastus"]),
            "location_abbr": self.pick(["ca", "ca", "ce"], ["us"]),
            "jumpbox_sku": self.pick(["small"]),
            "address_space": self.some(self.block, 1),
            "subnet_names": self.some(lambda: self.pick(SUBNET_NAMES, SUBNET_NAMES), 5),
            "tags": self.tags(),
        }

    def resource(self, resource_key: str) -> dict:
        return {
            "resource_key": resource_key,
            "resource_type": self.random.choice(
                [resource_key.split(".")[0]] * 9 + ["kv"]
            ),
            "name": self.pick(
                [*ACCOUNTS[:3], "g", "rg-app-dev-ca", "tfstate", "data"],
                EDGE_CASE_STRINGS,
            ),
            "resource_group": self.pick(GROUPS),
            "subscription_id": self.pick(SUBSCRIPTIONS, ["", "s3"]),
            "scope": self.pick([self.scope()]),
            "environment": self.pick(ENVIRONMENTS, ["", "a/b"]),
            "location": self.pick(["Canada Central"]),
            "tags": self.tags(),
            "properties": self.properties(),
            "depends_on": self.some(lambda: self.pick(RESOURCE_KEYS, ["vnet"]), 2),
        }

    def resources(self) -> list[dict]:
        rows = []
        for deployment_id in range(4, 44):
            state = {key: self.resource(key) for key in RESOURCE_KEYS}
            for snapshot_id in sorted(
                self.random.sample(range(-1, 12), self.random.randint(1, 5))
            ):
                snapshot_key = {
                    "deployment_id": deployment_id,
                    "snapshot_id": snapshot_id,
                }
                state |= {
                    key: self.resource(key)
                    for key in self.random.sample(RESOURCE_KEYS, 4)
                }
                for key in self.random.sample(RESOURCE_KEYS, 9):
                    rows.append(
                        state[key] | snapshot_key | {"taken_at": self.instant()}
                    )
        return rows

    def feed_line(self) -> dict:
        record = self.resource(self.random.choice(RESOURCE_KEYS)) | {
            "op": self.pick(["upsert", "upsert", "delete"], ["UPSERT"]),
            "properties": {
                "public": self.pick([False, True, "false"]),
                "network_acls": self.pick(
                    [{"default_action": self.pick(["Deny", "Allow"])}]
                ),
                "a": {
                    "b": {"c": {"d": {"e": {"f": -(2**40), "g": [{"h": 1}], "i": {}}}}}
                },
                "note": self.pick(EDGE_CASE_STRINGS, ["[1]", '{"x": 1}']),
            },
        }
        record["resource_key"] = self.pick([record["resource_key"]], [""])
        fields = self.random.sample(
            list(record.items()), len(record) - self.random.randint(0, 1)
        )
        json_options = {
            "indent": self.pick([None, 1]),
            "ensure_ascii": self.pick([True]),
        }
        text = json.dumps(dict(fields), **json_options)
        invalid_payloads = [
            "",
            "[]",
            "null",
            "17",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"{text}]",
        ]
        return {
            "deployment_id": self.random.randrange(8),
            "payload": self.pick([text], invalid_payloads),
        }

    def network(self, network_id: int) -> dict:
        name_prefix = (
            f"{self.random.choice(LICENSE_PLATES)}-{self.random.choice(ENVIRONMENTS)}"
        )
        return {
            "network_id": network_id,
            "name": f"{name_prefix}-vwan-spoke",
            "resource_group": self.pick([f"{name_prefix}-networking"]),
            "address_space": self.some(self.block, 4),
            "subnets": self.some(self.subnet, 9),
        }

    def subnet(self) -> dict | None:
        entry = {
            "subnet_name": self.pick(SUBNET_NAMES),
            "cidr": self.block(),
            "rule_set": self.pick(RULE_SETS, ["empty"]),
            "managed": self.pick([True, False]),
        }
        return self.pick([entry], [entry])

    def rule(self, index: int) -> dict:
        choice = self.random.choice
        return {
            "rule_set": choice(RULE_SETS),
            "rule_name": f"{choice('aBé')}{index}",
            "priority": choice([100, 100, 200, 300]),
            "direction": choice(["Inbound", "Inbound", "Outbound"]),
            "access": choice(["Allow", "Allow", "Deny"]),
            "protocol": choice(["Tcp", "Tcp", "Udp", "*"]),
            "src_prefix": self.pick([*TAGS, "*"]),
            "dst_prefix": self.pick([*TAGS, "*"]),
            "src_port_range": self.pick(
                ["*", "*", "1024-65535", "0-1023"], INVALID_PORT_SPECS
            ),
            "dst_port_range": self.pick([*PORT_SPECS, None], INVALID_PORT_SPECS),
            "dst_port_ranges": self.some(
                lambda: self.pick(PORT_SPECS + INVALID_PORT_SPECS), 2
            ),
        }

    def flow(self) -> dict:
        network_id = self.random.randrange(25)
        peer_network_id = network_id + 1 if network_id % 9 else network_id
        flow = {
            "network_id": self.pick([network_id]),
            "local_ip": self.address(),
            "remote_ip": self.pick([self.address()], EDGE_CASE_STRINGS),
            "peer_network_id": self.pick([network_id, peer_network_id], [99]),
            "direction": self.pick(["Inbound", "Outbound"], ["inbound"]),
            "protocol": self.pick(["Tcp", "Tcp", "Udp"], ["TCP", "*"]),
            "src_tag": self.pick(TAGS, ["", "*"]),
            "dst_tag": self.pick(TAGS),
            "src_port": self.pick([50000, 53], [-1, 65536]),
            "dst_port": self.pick(PORTS, [-1, 65536]),
            "byte_count": self.pick([self.random.randrange(5000)], [0, -7, 2**40]),
            "review_label": self.pick([None, "benign", "hostile"], ["Hostile"]),
        }
        port_scan = {
            "ts": at(minutes=self.random.choice([0, 5, 9, 10])),
            "network_id": 1,
            "remote_ip": "198.51.100.7",
            "direction": "Inbound",
            "dst_port": self.random.randrange(26),
        }
        return flow | port_scan if self.random.random() < 0.05 else flow

    def control_event(self) -> dict:
        return {
            "action": self.random.choice(
                ["add", "remove", "create", "delete"] * 4 + ["ADD"]
            ),
            "actor_id": self.pick(OBJECT_IDS),
            "subscription_id": self.pick(SUBSCRIPTIONS),
            "resource_group": self.pick(GROUPS),
            "account": self.pick(ACCOUNTS),
            "ip": self.pick(CALLER_IPS, ["192.0.2.8", "192.0.2.9"]),
            "lock_name": self.pick(["a", "b"]),
            "lock_type": self.pick(["CanNotDelete", "CanNotDelete", "ReadOnly"]),
        }

    def request(self) -> dict:
        return {
            "account": self.pick(ACCOUNTS, EDGE_CASE_STRINGS),
            "ip": self.pick(CALLER_IPS),
            "service_tag": self.pick([None], ["AzureServices", "Other"]),
            "object_id": self.pick(OBJECT_IDS),
            "operation": self.pick(
                ["read", "write", "delete"], ["write ", "WRITE", ""]
            ),
        }

    def backend_run(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "ts": self.instant(),
            "account_type": self.pick(
                ["user", "servicePrincipal"], ["", " ", "managedIdentity"]
            ),
            "login_name": self.pick(["ann", "bot"], ["ANN"]),
            "caller_ip": self.address(),
            "subscription_id": self.pick(SUBSCRIPTIONS, [""]),
            "resource_group": self.pick(GROUPS),
            "account": self.pick(ACCOUNTS, [""]),
            "container": self.pick(["tfstate", "logs"]),
        }

    def identity(self, object_id: str) -> dict:
        return {
            "object_id": object_id,
            "account_type": self.random.choice(ACCOUNT_TYPES),
            "login_name": self.pick(["ann", "bot"]),
            "license_plate": self.pick(LICENSE_PLATES),
        }

    def grant(self) -> dict:
        return {
            "object_id": self.random.choice(OBJECT_IDS),
            "role": self.pick(ROLES),
            "scope": self.scope(),
            "granted_at": self.pick([self.instant()]),
        }

    def backend_config(self, config_id: int) -> dict:
        return {
            "config_id": config_id,
            "deployment_id": self.random.randrange(43),
            "layer": self.pick(["module", "environment"], ["Module"]),
            "resource_group": self.pick(GROUPS, [""]),
            "account": self.pick([*ACCOUNTS, "stapp"], [""]),
            "container": self.pick(["tfstate", "tfstate", "logs"]),
            "state_key": self.pick(["terraform.tfstate"], EDGE_CASE_STRINGS),
            "directory_auth": self.pick([True, False]),
        }

    def published_range(self, range_id: int) -> dict:
        timestamps = [at(minutes=10), at(minutes=30), at(days=10), at(days=21)]
        return {
            "range_id": range_id,
            "published_at": self.random.choice(timestamps),
            "tag": self.pick(["Storage", "storage", *TAGS], ["", "*"]),
            "cidr": self.block(),
        }
