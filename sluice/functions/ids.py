"""Identifier formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mssql_uuid(value) -> Column:
    """16 SQL Server ``UNIQUEIDENTIFIER`` bytes as text; null gives ''.

    SQL Server stores the first three groups little-endian, so bytes 3..0,
    5..4 and 7..6 are swapped before the usual 8-4-4-4-12 upper-case hex form.
    """
    v = F.col(value) if isinstance(value, str) else value
    h = F.upper(F.hex(v))

    def byte(i: int) -> Column:
        return F.substring(h, 2 * i + 1, 2)

    text = F.concat(
        byte(3), byte(2), byte(1), byte(0), F.lit("-"),
        byte(5), byte(4), F.lit("-"),
        byte(7), byte(6), F.lit("-"),
        byte(8), byte(9), F.lit("-"),
        F.substring(h, 21, 12),
    )
    return F.when(v.isNull(), F.lit("")).otherwise(text)
