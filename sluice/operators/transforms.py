"""Record transforms: labels, field masking, column mapping and type coercion."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from sluice.functions.ids import mssql_uuid


def label_names(key: str) -> list[str]:
    """Pieces of a label key split on dots and white space, empty pieces dropped."""
    return [p for p in re.split(r"[.\s]+", key or "") if p]


def label(df: DataFrame, key: str, value: str) -> DataFrame:
    """Set every piece of ``key`` as a top-level text column holding ``value``.

    A label always overwrites a column of the same name.
    """
    return df.withColumns({name: F.lit(value).cast("string") for name in label_names(key)})


def parser_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    """Apply ``"name value"`` label pairs; a repeated name keeps its first value."""
    seen: dict[str, str] = {}
    for item in labels:
        parts = item.split(None, 1)
        if len(parts) == 2 and parts[0] not in seen:
            seen[parts[0]] = parts[1]
    return df.withColumns({k: F.lit(v).cast("string") for k, v in seen.items()})


# AES key sizes in bytes: AES-128, AES-192, AES-256.
AES_KEY_BYTES = (16, 24, 32)


def check_mask_config(keys: list[str], sign_key: str | bytes) -> bytes:
    if not keys:
        raise ValueError("mask_fields needs at least one field name")
    raw = sign_key.encode("utf-8") if isinstance(sign_key, str) else bytes(sign_key)
    if len(raw) not in AES_KEY_BYTES:
        raise ValueError("mask_fields needs an AES key of 16, 24 or 32 bytes")
    return raw


def aes_text(value: Column, key: bytes) -> Column:
    """base64 (no line breaks) of AES-CBC with PKCS padding, IV in front."""
    enc = F.aes_encrypt(value.cast("string"), F.lit(bytearray(key)), F.lit("CBC"), F.lit("PKCS"))
    return F.regexp_replace(F.base64(enc), r"[\r\n]", "")


def mask_fields(df: DataFrame, keys: list[str], sign_key: str | bytes,
                column: str = "message") -> DataFrame:
    """Replace present, non-null payload fields in ``keys`` with AES ciphertext.

    The payload may be a map (keys unknown up front) or a struct; absent and
    null fields are left as they are. Other payload types are a configuration
    error, so nothing leaves unmasked by accident.
    """
    raw = check_mask_config(keys, sign_key)
    dtype = df.schema[column].dataType
    wanted = F.array(*[F.lit(k) for k in keys])
    if isinstance(dtype, MapType):
        masked = F.transform_values(
            F.col(column),
            lambda k, v: F.when(F.array_contains(wanted, k) & v.isNotNull(), aes_text(v, raw)).otherwise(v),
        )
        return df.withColumn(column, masked)
    if isinstance(dtype, StructType):
        names = {f.name for f in dtype.fields}
        c = F.col(column)
        for k in keys:
            if k in names:
                field = c.getField(k)
                c = c.withField(k, F.when(field.isNotNull(), aes_text(field, raw)))
        return df.withColumn(column, c)
    raise TypeError(f"cannot mask a payload of type {dtype.simpleString()}")


def map_columns(df: DataFrame, mapping: dict[str, str], target_columns: list[tuple[str, str]] | list[str],
                prefer: str = "envelope", payload: str = "message", keep: list[str] = ()) -> DataFrame:
    """Rename source fields into the target's column order.

    ``mapping`` is target column -> source field. A source field is an envelope
    column or a field of a structured payload; on a clash ``prefer`` decides
    ('envelope' for Doris and Hive targets, 'payload' for MySQL). Unmapped
    target columns are typed nulls. ``keep`` columns are carried in front.
    """
    targets = [(t, "string") if isinstance(t, str) else t for t in target_columns]
    ptype = df.schema[payload].dataType if payload in df.columns else None
    pfields = set()
    if isinstance(ptype, StructType):
        pfields = {f.name for f in ptype.fields}
    cols = [F.col(k) for k in keep]
    for name, dtype in targets:
        src = mapping.get(name)
        if src is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        in_env = src in df.columns
        in_payload = src in pfields
        if in_payload and (prefer == "payload" or not in_env):
            expr = F.col(payload).getField(src)
        elif in_env:
            expr = F.col(src)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


# Short and long type names accepted in a coercion schema.
COERCE_TYPES = {
    "string": "string", "s": "string",
    "float": "double", "f": "double",
    "long": "bigint", "l": "bigint",
}
COERCE_DEFAULTS = {"string": "", "double": 0.0, "bigint": 0}
_INTEGER = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_coerce_schema(schema: str) -> list[tuple[str, str]]:
    """``"col type, col type"`` to (column, Spark type); the INCREMENTAL marker is removed."""
    out = []
    for item in schema.split(","):
        parts = item.split()
        if not parts or parts[0].upper() == "INCREMENTAL":
            continue
        if len(parts) != 2 or parts[1].lower() not in COERCE_TYPES:
            raise ValueError(f"bad coercion entry: {item!r}")
        out.append((parts[0], COERCE_TYPES[parts[1].lower()]))
    return out


def coerce_value(text: Column, dtype: str, fill_defaults: bool = True) -> Column:
    """Text to ``dtype``: null gives the type default, a failed parse gives null."""
    if dtype == "string":
        value = text
    elif dtype == "bigint":
        value = F.when(text.rlike(_INTEGER), F.trim(text).try_cast("decimal(38,0)").try_cast("bigint"))
    else:
        value = F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))
    if fill_defaults:
        return F.when(text.isNull(), F.lit(COERCE_DEFAULTS[dtype]).cast(dtype)).otherwise(value)
    return value


def coerce_columns(values: Column, schema: str, fill_defaults: bool = True) -> list[Column]:
    """Typed columns from a map of column name to text, one per schema entry."""
    return [
        coerce_value(F.try_element_at(values, F.lit(name)), dtype, fill_defaults).alias(name)
        for name, dtype in parse_coerce_schema(schema)
    ]


# Declared database types by the kind of column they become; all others become text.
DECLARED_TYPES = {
    "bigint": ("TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "BIGINT"),
    "double": ("FLOAT", "REAL", "DOUBLE"),
    "boolean": ("BOOL", "BOOLEAN"),
    "timestamp": ("DATE", "DATETIME", "TIMESTAMP", "TIME"),
    "uuid": ("UNIQUEIDENTIFIER",),
}
DECLARED_DEFAULTS = {"bigint": 0, "double": 0.0, "boolean": False, "timestamp": "0001-01-01 00:00:00", "string": ""}


def declared_columns(declared: dict[str, str]) -> list[Column]:
    """Source columns typed as their database declares them, nulls as the type's default.

    ``declared`` is column name -> declared type; a length such as
    ``VARCHAR(20)`` is ignored. The read marker ``INCREMENTAL`` is dropped.
    """
    kinds = {name: kind for kind, names in DECLARED_TYPES.items() for name in names}
    columns = []
    for name, type_name in declared.items():
        if name.upper() == "INCREMENTAL":
            continue
        kind = kinds.get(type_name.split("(")[0].strip().upper(), "string")
        if kind == "uuid":
            value = mssql_uuid(F.col(name))
        else:
            value = F.coalesce(F.col(name).cast(kind), F.lit(DECLARED_DEFAULTS[kind]).cast(kind))
        columns.append(value.alias(name))
    return columns
