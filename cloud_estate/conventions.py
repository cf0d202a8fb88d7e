"""Conventions and constants shared by all deployments."""

ENVIRONMENTS = ("dev", "test", "prod")

# Defaults for missing string inputs. Missing tags default to no tags.
INPUT_DEFAULTS = {
    "project_name": "unnamed",
    "project_abbr": "app",
    "license_plate": "000000",
    "environment": "dev",
    "location": "Canada Central",
    "location_abbr": "ca",
    "jumpbox_sku": "Standard_F2s_v2",
}

# Inputs that have no default.
REQUIRED_INPUTS = ("subscription_id", "tenant_id", "address_space", "subnet_names")

# Allowed values for each enumerated input.
INPUT_ALLOWED_VALUES = {
    "environment": ENVIRONMENTS,
    "location": ("Canada Central", "Canada East"),
    "location_abbr": ("ca", "ce"),
}

# Maps name template placeholders to deployment inputs.
TEMPLATE_FIELDS = {
    "{p}": "project_abbr",
    "{e}": "environment",
    "{l}": "location_abbr",
    "{n}": "license_plate",
    "{s}": "jumpbox_sku",
    "{t}": "tenant_id",
}

# Appended to "<license_plate>-<environment>" to name a deployment's VNet and its resource group.
NETWORK_NAME_SUFFIX = "-vwan-spoke"
NETWORK_GROUP_SUFFIX = "-networking"

# Identifies the pre-existing VNet in dependency lists.
NETWORK_DEPENDENCY = "vnet"

# Standard subnets in address order. Each is protected by the rule set of the same name.
BASTION_SUBNET = "AzureBastionSubnet"
SUBNET_LAYOUT = ("core", "data", "security", BASTION_SUBNET)
SUBNET_BITS = 2

# SSH and RDP.
ADMIN_PORTS = (22, 3389)

# Destination ports used to classify traffic by service.
SERVICE_PORTS = {
    "web": (80, 443),
    "database": (1433, 5432),
    "admin": ADMIN_PORTS,
    "bastion": (5701, 8080),
}

# Resource types whose names must be globally unique.
GLOBALLY_NAMED_TYPES = ("adf", "kv", "storage")

# The only resource type that inherits its deployment's tags.
TAGGED_TYPE = "adf"

# Property keys for the firewall's default action and bypass setting, by account type.
FIREWALL_PROPERTIES = {
    "storage": ("default-action", "bypass"),
    "kv": ("network_acls.default_action", "network_acls.bypass"),
}
TRUSTED_SERVICES = "AzureServices"

DELETION_LOCK = "CanNotDelete"

# Identity types that can log in, and the roles assigned to them.
LOGIN_TYPES = ("user", "servicePrincipal")
SUBSCRIPTION_ROLE = "Contributor"
STATE_ROLE = "Storage Blob Data Contributor"

BACKEND_LOCATION = "canadacentral"

# Catalog keys of the name templates for state backend resources, and the state file name.
BACKEND_NAME_KEYS = {
    "resource_group": "rg.state",
    "account": "storage",
    "container": "container",
}
STATE_KEY = "terraform.tfstate"

# Service tags that have no published ranges and are derived from the IP address.
NETWORK_TAG = "VirtualNetwork"
INTERNET_TAG = "Internet"

# Provider segment of the scope path for each resource type.
PROVIDERS = {
    "adf": "Microsoft.DataFactory/factories",
    "kv": "Microsoft.KeyVault/vaults",
    "nic": "Microsoft.Network/networkInterfaces",
    "nsg": "Microsoft.Network/networkSecurityGroups",
    "pe": "Microsoft.Network/privateEndpoints",
    "storage": "Microsoft.Storage/storageAccounts",
    "vm": "Microsoft.Compute/virtualMachines",
    "vnet": "Microsoft.Network/virtualNetworks",
}
