"""Analytics for resource inventory, networks and access logs across cloud deployments."""

__version__ = "0.1.0"
