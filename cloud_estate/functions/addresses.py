"""Helpers for IPv4 addresses and CIDR blocks, represented using 64-bit integers.

Parsing is strict: ASCII digits only, with no leading zeros or whitespace. Any other input,
including IPv6, parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED_QUAD = r"\.".join([_OCTET] * 4)
_IPV4_PATTERN = rf"\A{_DOTTED_QUAD}\z"
_CIDR_PATTERN = rf"\A{_DOTTED_QUAD}/(?:3[0-2]|[12]?[0-9])\z"


def is_ipv4_address(text: Column) -> Column:
    """Return whether the string is a valid IPv4 address, or false for null."""
    return text.isNotNull() & text.rlike(_IPV4_PATTERN)


def parse_address(text: Column) -> Column:
    """Parse an IPv4 address into a long, or null if invalid."""
    return F.when(text.rlike(_IPV4_PATTERN), _ipv4_to_long(text))


def parse_block(text: Column) -> Column:
    """Parse a CIDR block into a (prefix_length, first_ip, last_ip) struct, or null if invalid."""
    prefix_length = F.substring_index(text, "/", -1).try_cast("int")
    first_ip = network_address(
        _ipv4_to_long(F.substring_index(text, "/", 1)), prefix_length
    )
    return F.when(text.rlike(_CIDR_PATTERN), _cidr_struct(first_ip, prefix_length))


def cidr_subnet(cidr: Column, new_bits: int, subnet_index: Column) -> Column:
    """Split a CIDR block into 2 ** new_bits equal subnets and return the one at `subnet_index`."""
    prefix_length = cidr["prefix_length"] + new_bits
    return _cidr_struct(
        cidr["first_ip"] + subnet_index * block_size(prefix_length), prefix_length
    )


def can_split(cidr: Column, new_bits: int) -> Column:
    """Return whether the CIDR block is non-null and can be split into 2 ** new_bits subnets."""
    return F.coalesce(cidr["prefix_length"] <= ADDRESS_BITS - new_bits, F.lit(False))


def block_size(prefix_length: Column) -> Column:
    """Return the number of addresses in a CIDR block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), ADDRESS_BITS - prefix_length
    )


def network_address(address: Column, prefix_length: Column) -> Column:
    """Return the address with its host bits cleared."""
    host_bits = ADDRESS_BITS - prefix_length
    network_bits = F.call_function("shiftright", address, host_bits)
    return F.call_function("shiftleft", network_bits, host_bits)


def format_cidr(cidr: Column) -> Column:
    """Format a block in CIDR notation (a.b.c.d/p)."""
    octets = [F.shiftright(cidr["first_ip"], shift) % 256 for shift in (24, 16, 8, 0)]
    return F.concat(
        F.concat_ws(".", *octets), F.lit("/"), cidr["prefix_length"].cast("string")
    )


def _cidr_struct(first_ip: Column, prefix_length: Column) -> Column:
    return F.struct(
        prefix_length.alias("prefix_length"),
        first_ip.alias("first_ip"),
        (first_ip + block_size(prefix_length) - 1).alias("last_ip"),
    )


def _ipv4_to_long(text: Column) -> Column:
    # substring_index operates on the raw bytes, which makes it faster than split.
    a, b, c, d = (
        F.substring_index(F.substring_index(text, ".", count), ".", -1).try_cast("long")
        for count in (1, 2, 3, 4)
    )
    return F.shiftleft(a, 24) + F.shiftleft(b, 16) + F.shiftleft(c, 8) + d
