"""Addresses and numbers from raw big-endian bytes, as JVM-side expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.common import let


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_hex(b) -> Column:
    """Bytes as lower-case hex."""
    return F.lower(F.hex(_c(b)))


def unsigned_int(b) -> Column:
    """Up to 8 big-endian bytes as an unsigned integer, ``decimal(20,0)``.

    ``conv`` handles the full unsigned 64-bit range; an empty value is null.
    """
    h = F.hex(_c(b))
    return F.when(F.length(h) > 0, F.conv(h, 16, 10).cast("decimal(20,0)"))


def unsigned_long(b) -> Column:
    """Up to 7 big-endian bytes (or values known to fit) as a long."""
    h = F.hex(_c(b))
    return F.when(F.length(h) > 0, F.conv(h, 16, 10).cast("bigint"))


def signed_int(b, width) -> Column:
    """Big-endian two's complement integer of ``width`` bytes (1..8), as ``decimal(20,0)``."""
    u = unsigned_int(b)
    w = _c(width) if not isinstance(width, int) else F.lit(width)
    signed = u
    for n in range(1, 9):
        half = F.lit(Decimal(2 ** (8 * n - 1)))
        full = F.lit(Decimal(2 ** (8 * n)))
        signed = F.when((w == n) & (u >= half), u - full).otherwise(signed)
    return signed.cast("decimal(20,0)")


def ipv4_text(b) -> Column:
    """4 bytes as dotted IPv4 text."""
    x = F.conv(F.hex(_c(b)), 16, 10).cast("bigint")
    return F.concat_ws(
        ".",
        F.shiftright(x, 24).bitwiseAND(255).cast("string"),
        F.shiftright(x, 16).bitwiseAND(255).cast("string"),
        F.shiftright(x, 8).bitwiseAND(255).cast("string"),
        x.bitwiseAND(255).cast("string"),
    )


def ipv6_text(b) -> Column:
    """16 bytes as IPv6 text in RFC 5952 form.

    Groups lose leading zeros, and the first longest run of two or more zero
    groups becomes ``::``.
    """
    h = F.hex(_c(b))
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.lower(F.conv(F.substring(h, i * 4 + 1, F.lit(4)), 16, 16)),
    )

    def compress(wrapped: Column) -> Column:
        # ``wrapped`` is ':g0:g1:...:g7:'; the first match of the longest run
        # of zero groups becomes '::', then the wrapping colons go unless they
        # are part of '::'.
        steps = []
        for run in range(8, 1, -1):
            pattern = r"^(.*?):0(?::0){" + str(run - 1) + r"}:(.*)$"
            steps.append(F.when(wrapped.rlike(pattern), F.regexp_replace(wrapped, pattern, "$1::$2")))
        return F.regexp_replace(F.coalesce(*steps, wrapped), r"^:(?!:)|(?<!:):$", "")

    return let(F.concat(F.lit(":"), F.array_join(groups, ":"), F.lit(":")), compress)


def mac_text(b) -> Column:
    """Bytes as lower-case hex pairs joined by ':'."""
    return F.regexp_replace(lower_hex(b), r"(..)(?!$)", "$1:")


def ip_text(b) -> Column:
    """4 bytes as IPv4, 16 as IPv6, anything else null."""
    n = F.octet_length(_c(b))
    return F.when(n == 4, ipv4_text(b)).when(n == 16, ipv6_text(b))
