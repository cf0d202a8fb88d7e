"""Helpers for port numbers and the port ranges in traffic rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloud_estate.conventions import SERVICE_PORTS

MAX_PORT = 65535
OTHER_SERVICE = "other"


def parse_port_range(text: Column) -> Column:
    """Parse a port range into a struct of inclusive bounds `first` and `last`, or null if invalid.

    Accepts `*`, a single port, or `a-b` with a <= b. Surrounding spaces are ignored.
    """
    spec = F.trim(text)
    first = F.substring_index(spec, "-", 1).try_cast("int")
    last = F.substring_index(spec, "-", -1).try_cast("int")
    is_valid = spec.rlike(r"\A[0-9]{1,5}(?:-[0-9]{1,5})?\z") & last.between(
        first, MAX_PORT
    )
    return F.when(spec == "*", _interval(F.lit(0), F.lit(MAX_PORT))).when(
        is_valid, _interval(first, last)
    )


def format_port_range(first: Column, last: Column) -> Column:
    """Format a port range as `a-b`, or as `a` for a single port."""
    return F.when(first == last, first.cast("string")).otherwise(
        F.concat_ws("-", first, last)
    )


def service_name(port: Column) -> Column:
    """Map a port to its service name, or `other` if the port is unknown or null."""
    cases = [F.when(port.isin(*ports), name) for name, ports in SERVICE_PORTS.items()]
    return F.coalesce(*cases, F.lit(OTHER_SERVICE))


def _interval(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
