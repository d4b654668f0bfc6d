"""Byte walking for NetFlow v9 and IPFIX, run per Arrow batch on executors.

Sets, template records and variable-length data records are sequential
structures: each length decides where the next item starts, so they are cut
here with a few lines of Python per datagram (``mapInArrow``) or per data set
(a pandas UDF). Fixed-layout records are cut by Spark itself; Spark also
partitions the datagrams, joins templates and decodes the values.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

SET_SCHEMA = (
    "exporter string, seq bigint, version int, domain bigint, set_index int, "
    "set_id int, body binary, reject string"
)
TEMPLATE_SCHEMA = (
    "exporter string, seq bigint, version int, domain bigint, set_index int, record_in_set int, "
    "template_id int, field_index int, enterprise_id bigint, field_id int, length int"
)

# Message header sizes and where the exporter's domain id sits.
V9_HEADER, V9_DOMAIN_AT = 20, 16
IPFIX_HEADER, IPFIX_DOMAIN_AT = 16, 12
VARIABLE_LENGTH = 0xFFFF
ENTERPRISE_BIT = 0x8000


def _sets(payload: bytes):
    """(version, domain, [(set_index, set_id, body)]) of a v9 or IPFIX datagram."""
    if len(payload) < 2:
        return None
    version = struct.unpack_from(">H", payload, 0)[0]
    if version == 9:
        header, domain_at = V9_HEADER, V9_DOMAIN_AT
    elif version == 10:
        header, domain_at = IPFIX_HEADER, IPFIX_DOMAIN_AT
    else:
        return None
    if len(payload) < header:
        return version, None, []
    domain = struct.unpack_from(">I", payload, domain_at)[0]
    sets, pos, index, end = [], header, 0, len(payload)
    while pos + 4 <= end:
        set_id, set_len = struct.unpack_from(">HH", payload, pos)
        if set_len < 4 or pos + set_len > end:
            break
        sets.append((index, set_id, payload[pos + 4: pos + set_len]))
        pos += set_len
        index += 1
    return version, domain, sets


def split_sets(batches):
    """Datagrams (exporter, seq, payload) to one row per set.

    An IPFIX message holding a set id 0 or 1 is rejected as a whole: it gives
    one row with ``reject = 'set_id'`` and no sets.
    """
    for batch in batches:
        cols = {n: [] for n in ("exporter", "seq", "version", "domain", "set_index", "set_id", "body", "reject")}
        exporters = batch.column("exporter").to_pylist()
        seqs = batch.column("seq").to_pylist()
        payloads = batch.column("payload").to_pylist()
        for exporter, seq, payload in zip(exporters, seqs, payloads):
            parsed = _sets(payload or b"")
            if parsed is None:
                continue
            version, domain, sets = parsed
            rows = [(s[0], s[1], s[2], None) for s in sets]
            if version == 10 and any(s[1] in (0, 1) for s in sets):
                rows = [(None, None, None, "set_id")]
            for set_index, set_id, body, reject in rows:
                cols["exporter"].append(exporter)
                cols["seq"].append(seq)
                cols["version"].append(version)
                cols["domain"].append(domain)
                cols["set_index"].append(set_index)
                cols["set_id"].append(set_id)
                cols["body"].append(body)
                cols["reject"].append(reject)
        yield pa.RecordBatch.from_pydict(cols, schema=_arrow(SET_SCHEMA))


def _template_records(version: int, body: bytes):
    """Template records of one template set: [(template_id, [(enterprise, field_id, length)])]."""
    out, pos, end = [], 0, len(body)
    while pos + 4 <= end:
        template_id, count = struct.unpack_from(">HH", body, pos)
        pos += 4
        fields = []
        for _ in range(count):
            if pos + 4 > end:
                return out
            field_id, length = struct.unpack_from(">HH", body, pos)
            pos += 4
            enterprise = 0
            if version == 10 and field_id & ENTERPRISE_BIT:
                if pos + 4 > end:
                    return out
                enterprise = struct.unpack_from(">I", body, pos)[0]
                field_id &= ~ENTERPRISE_BIT
                pos += 4
            fields.append((enterprise, field_id, length))
        if count:
            out.append((template_id, fields))
    return out


def parse_templates(batches):
    """Template sets to one row per template field, in definition order."""
    names = ("exporter", "seq", "version", "domain", "set_index", "record_in_set",
             "template_id", "field_index", "enterprise_id", "field_id", "length")
    for batch in batches:
        cols = {n: [] for n in names}
        data = {n: batch.column(n).to_pylist() for n in ("exporter", "seq", "version", "domain", "set_index", "body")}
        for i in range(batch.num_rows):
            version = data["version"][i]
            for rec, (template_id, fields) in enumerate(_template_records(version, data["body"][i] or b"")):
                for f_index, (enterprise, field_id, length) in enumerate(fields):
                    for n, v in zip(names, (data["exporter"][i], data["seq"][i], version, data["domain"][i],
                                            data["set_index"][i], rec, template_id, f_index, enterprise,
                                            field_id, length)):
                        cols[n].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=_arrow(TEMPLATE_SCHEMA))


def _records(body: bytes, lengths: list[int]):
    """Cut a data set into records of fields; stops at padding or a cut-off record."""
    out, pos, end = [], 0, len(body)
    fixed = VARIABLE_LENGTH not in lengths
    if fixed:
        size = sum(lengths)
        if size <= 0:
            return out
        for r in range(end // size):
            start, fields = r * size, []
            for n in lengths:
                fields.append(body[start: start + n])
                start += n
            out.append(fields)
        return out
    while pos < end:
        fields, p = [], pos
        for n in lengths:
            if n == VARIABLE_LENGTH:
                if p >= end:
                    return out
                n = body[p]
                p += 1
                if n == 255:
                    if p + 2 > end:
                        return out
                    n = struct.unpack_from(">H", body, p)[0]
                    p += 2
            if p + n > end:
                return out
            fields.append(body[p: p + n])
            p += n
        if p == pos:
            return out
        out.append(fields)
        pos = p
    return out


def float_text(raw: bytes, kind: str | None) -> str | None:
    """IEEE float bytes as the shortest decimal that reads back at that width."""
    if kind == "float32" and len(raw) == 4:
        return str(np.frombuffer(raw, dtype=">f4").astype(np.float32)[0])
    if kind == "float64" and len(raw) == 8:
        return repr(struct.unpack(">d", raw)[0])
    return None


@F.pandas_udf(ArrayType(ArrayType(BinaryType())))
def variable_records(body: pd.Series, lengths: pd.Series) -> pd.Series:
    """Field bytes of every record of data sets whose layout has variable-length fields.

    Null input (a fixed layout, cut in Spark instead) gives null at once.
    """
    out = [None] * len(body)
    for i in np.flatnonzero(body.notna().values):
        out[i] = _records(bytes(body.iat[i]), list(lengths.iat[i]))
    return pd.Series(out, dtype=object)


@F.pandas_udf(StringType())
def float_texts(raw: pd.Series, kind: pd.Series) -> pd.Series:
    """Float field text; only the non-null inputs (float fields) are touched."""
    out = [None] * len(raw)
    for i in np.flatnonzero(raw.notna().values):
        out[i] = float_text(bytes(raw.iat[i]), kind.iat[i])
    return pd.Series(out, dtype=object)


_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _arrow(ddl: str) -> pa.Schema:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(pa.field(name, _TYPES[typ]))
    return pa.schema(fields)
