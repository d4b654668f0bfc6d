"""Decoding bare binary Avro datums (no container, no schema id).

``from_avro`` (the spark-avro module) is used when the session has it. A
deployment without that module gets this small Arrow-batched decoder instead,
which handles the record shapes the collector's transform is used with: flat
records of null, boolean, int, long, float, double, bytes and string fields,
and unions of null with one of them.
"""

from __future__ import annotations

import json
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPARK_TYPES = {"boolean": "boolean", "int": "int", "long": "bigint", "float": "float",
               "double": "double", "bytes": "binary", "string": "string"}


class _Reader:
    def __init__(self, data: bytes):
        self.b, self.i = data, 0

    def long(self) -> int:
        shift = result = 0
        while True:
            if self.i >= len(self.b):
                raise ValueError("truncated varint")
            byte = self.b[self.i]
            self.i += 1
            result |= (byte & 0x7F) << shift
            if not byte & 0x80:
                break
            shift += 7
            if shift > 63:
                raise ValueError("varint too long")
        return (result >> 1) ^ -(result & 1)

    def take(self, n: int) -> bytes:
        if n < 0 or self.i + n > len(self.b):
            raise ValueError("truncated value")
        out = self.b[self.i: self.i + n]
        self.i += n
        return out

    def value(self, typ):
        if isinstance(typ, list):
            branch = self.long()
            if not 0 <= branch < len(typ):
                raise ValueError("bad union branch")
            return self.value(typ[branch])
        if isinstance(typ, dict):
            typ = typ["type"]
        if typ == "null":
            return None
        if typ == "boolean":
            v = self.take(1)[0]
            if v > 1:
                raise ValueError("bad boolean")
            return bool(v)
        if typ in ("int", "long"):
            v = self.long()
            if typ == "int" and not -(2 ** 31) <= v < 2 ** 31:
                raise ValueError("int out of range")
            return v
        if typ == "float":
            return struct.unpack("<f", self.take(4))[0]
        if typ == "double":
            return struct.unpack("<d", self.take(8))[0]
        if typ == "bytes":
            return self.take(self.long())
        if typ == "string":
            return self.take(self.long()).decode("utf-8")
        raise ValueError(f"unsupported type {typ!r}")


def record_ddl(schema: dict) -> str:
    """Spark DDL of a flat Avro record schema."""
    parts = []
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, list):
            t = next(x for x in t if x != "null")
        if isinstance(t, dict):
            t = t["type"]
        parts.append(f"{f['name']}: {SPARK_TYPES[t]}")
    return f"struct<{', '.join(parts)}>"


def decode_record(data: bytes | None, schema: dict) -> dict | None:
    """The record, or None when the datum does not read fully with no byte left over."""
    if data is None:
        return None
    r = _Reader(bytes(data))
    try:
        out = {f["name"]: r.value(f["type"]) for f in schema["fields"]}
    except (ValueError, UnicodeDecodeError, struct.error):
        return None
    return out if r.i == len(r.b) else None


def avro_decoder(schema_json: str):
    """(decode, decodes) pandas UDFs for one flat record schema."""
    schema = json.loads(schema_json)
    ddl = record_ddl(schema)
    names = [f["name"] for f in schema["fields"]]

    @F.pandas_udf(ddl)
    def decode(values: pd.Series) -> pd.DataFrame:
        rows = [decode_record(v, schema) or {} for v in values]
        return pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in names})

    @F.pandas_udf("boolean")
    def decodes(values: pd.Series) -> pd.Series:
        return values.map(lambda v: decode_record(v, schema) is not None).astype(bool)

    return decode, decodes


def spark_avro_available(spark) -> bool:
    """Whether the session has the spark-avro module (checked at analysis time, no job)."""
    try:
        from pyspark.sql.avro.functions import from_avro

        spark.range(1).select(from_avro(F.lit(b""), '"int"')).schema
        return True
    except Exception:
        return False


def from_avro_or_fallback(spark, value: Column, schema_json: str) -> tuple[Column, Column]:
    """(message, decoded) for bare Avro datums; undecodable values give (null, false)."""
    if spark_avro_available(spark):
        from pyspark.sql.avro.functions import from_avro

        message = from_avro(value, schema_json, {"mode": "PERMISSIVE"})
        return message, message.isNotNull()
    decode, decodes = avro_decoder(schema_json)
    decoded = decodes(value)
    return F.when(decoded, decode(value)), decoded
