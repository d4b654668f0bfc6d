"""Captured socket payloads: split into lines and attribute them to their peer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import trim_unicode


def peer_address(peer) -> Column:
    """``address:port`` without the port, square brackets removed (IPv6)."""
    p = F.col(peer) if isinstance(peer, str) else peer
    host = F.when(F.instr(p, ":") > 0, F.regexp_extract(p, r"^(.*):[^:]*$", 1)).otherwise(p)
    return F.regexp_replace(host, r"^\[(.*)\]$", "$1")


def split_payloads(df: DataFrame, by_line: bool = True, payload: str = "payload") -> DataFrame:
    """Whole payloads, or their trimmed non-empty lines with the line position.

    Lines split on '\\n'; each piece loses leading and trailing Unicode white
    space ('\\r' included) and empty pieces are dropped. ``line_no`` is the
    piece's position among all pieces of the payload.
    """
    if not by_line:
        return df.withColumn("line_no", F.lit(0)).withColumn("message", F.col(payload))
    pieces = df.select("*", F.posexplode(F.split(F.col(payload), "\n")).alias("line_no", "_piece"))
    return (
        pieces.withColumn("message", trim_unicode(F.col("_piece")))
        .filter(F.length("message") > 0)
        .withColumn("line_no", F.col("line_no").cast("int"))
        .drop("_piece")
    )
