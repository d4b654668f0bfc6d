"""Readable labels for decoded flows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# TCP flag letters for bits 0x01 .. 0x80: FIN, SYN, RST, PSH, ACK, URG, ECE, CWR.
TCP_FLAG_LETTERS = "FSRPAUEC"
# IP protocol numbers with a name; any other number has an empty name.
PROTOCOL_NAMES = {1: "icmp", 6: "tcp", 17: "udp", 47: "gre"}


def tcp_flags_text(flags) -> Column:
    """Flags as '[' + eight letters or dots + ']', e.g. 0x12 gives '[.S..A...]'."""
    f = F.col(flags) if isinstance(flags, str) else flags
    letters = [
        F.when(f.bitwiseAND(1 << i) != 0, F.lit(ch)).otherwise(F.lit("."))
        for i, ch in enumerate(TCP_FLAG_LETTERS)
    ]
    return F.concat(F.lit("["), *letters, F.lit("]"))


def protocol_name(protocol) -> Column:
    p = F.col(protocol) if isinstance(protocol, str) else protocol
    names = F.create_map(*[x for k, v in PROTOCOL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, p), F.lit(""))
