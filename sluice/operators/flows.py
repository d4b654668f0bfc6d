"""Flow export decoding: NetFlow v1/v5/v6/v7, v9 and IPFIX.

Fixed-layout versions are decoded with byte slicing in Spark expressions (no
Python). v9 and IPFIX are cut into sets and template records by the small
Arrow helpers in ``flow_codec``; the template each data set uses is found by
an as-of join against template validity ranges, and field values are named
and typed by a join to the information-element table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import net
from sluice.functions.text import utf8_text
from sluice.operators import flow_codec
from sluice.operators.flow_codec import VARIABLE_LENGTH
from sluice.operators.payloads import peer_address

# Header and record sizes in bytes of the fixed-layout versions.
FIXED_SIZES = {1: (16, 48), 5: (24, 48), 6: (24, 52), 7: (24, 52)}
KNOWN_VERSIONS = (1, 5, 6, 7, 9, 10)
MAX_FIXED_COUNT = 32


def _u(payload: Column, start: Column, n: int) -> Column:
    """Unsigned big-endian integer of ``n`` bytes at 0-based ``start``."""
    return F.conv(F.hex(F.substring(payload, start + 1, F.lit(n))), 16, 10).cast("bigint")


def flow_version(payload: Column) -> Column:
    return F.when(F.octet_length(payload) >= 2, _u(payload, F.lit(0), 2).cast("int"))


def _sizes(version: Column) -> tuple[Column, Column]:
    header = F.lit(None).cast("int")
    record = F.lit(None).cast("int")
    for v, (h, r) in FIXED_SIZES.items():
        header = F.when(version == v, F.lit(h)).otherwise(header)
        record = F.when(version == v, F.lit(r)).otherwise(record)
    return header, record


def fixed_reject_reason(payload: Column) -> Column:
    """Why a datagram gives no flows, before set parsing: short, version, count, truncated."""
    version = flow_version(payload)
    count = F.when(F.octet_length(payload) >= 4, _u(payload, F.lit(2), 2))
    header, record = _sizes(version)
    fixed = version.isin(list(FIXED_SIZES))
    return (
        F.when(F.octet_length(payload) < 4, F.lit("short"))
        .when(~version.isin(list(KNOWN_VERSIONS)), F.lit("version"))
        .when(fixed & ((count < 1) | (count > MAX_FIXED_COUNT)), F.lit("count"))
        .when(fixed & (F.octet_length(payload) < header + count * record), F.lit("truncated"))
    )


def flows_fixed(datagrams: DataFrame) -> DataFrame:
    """One row per flow record of valid v1, v5, v6 and v7 datagrams."""
    p = F.col("payload")
    version = flow_version(p)
    header, record = _sizes(version)
    valid = (
        datagrams.withColumn("version", version)
        .filter(F.col("version").isin(list(FIXED_SIZES)))
        .filter(fixed_reject_reason(p).isNull())
        .withColumn("_count", _u(p, F.lit(2), 2).cast("int"))
        .withColumn("_header", header)
        .withColumn("_record", record)
    )
    flows = valid.select(
        "exporter", "seq", "version", "payload", "_header", "_record",
        F.explode(F.sequence(F.lit(0), F.col("_count") - 1)).alias("flow_index"),
    )
    base = F.col("_header") + F.col("flow_index") * F.col("_record")
    v = F.col("version")

    def at(off: int, n: int) -> Column:
        return _u(p, base + off, n)

    def ip(off: int) -> Column:
        return net.ipv4_text(F.substring(p, base + off + 1, F.lit(4)))

    v1 = v == 1
    v5 = v == 5
    return flows.select(
        "exporter",
        "seq",
        "version",
        F.col("flow_index").cast("int").alias("flow_index"),
        _u(p, F.lit(8), 4).alias("unix_secs"),
        ip(0).alias("src_addr"),
        ip(4).alias("dst_addr"),
        ip(8).alias("next_hop"),
        at(12, 2).cast("int").alias("input"),
        at(14, 2).cast("int").alias("output"),
        at(16, 4).alias("packets"),
        at(20, 4).alias("bytes"),
        at(24, 4).alias("first_ms"),
        at(28, 4).alias("last_ms"),
        at(32, 2).cast("int").alias("src_port"),
        at(34, 2).cast("int").alias("dst_port"),
        F.when(v1, at(40, 1)).otherwise(at(37, 1)).cast("int").alias("tcp_flags"),
        at(38, 1).cast("int").alias("protocol"),
        at(39, 1).cast("int").alias("tos"),
        F.when(v5, at(40, 2)).cast("int").alias("src_as"),
        F.when(v5, at(42, 2)).cast("int").alias("dst_as"),
        F.when(v5, at(44, 1)).cast("int").alias("src_mask"),
        F.when(v5, at(45, 1)).cast("int").alias("dst_mask"),
    )


# ------------------------------------------------------------------ v9 / IPFIX

TEMPLATE_SET_IDS = {9: 0, 10: 2}
FIRST_DATA_SET_ID = 256


def flow_sets(datagrams: DataFrame) -> DataFrame:
    """Sets of v9 and IPFIX datagrams, one row each (rejected messages: one reject row)."""
    version = flow_version(F.col("payload"))
    candidates = datagrams.filter(version.isin(9, 10)).select("exporter", "seq", "payload")
    return candidates.mapInArrow(flow_codec.split_sets, flow_codec.SET_SCHEMA)


def template_sets(sets: DataFrame) -> DataFrame:
    is_template = ((F.col("version") == 9) & (F.col("set_id") == 0)) | (
        (F.col("version") == 10) & (F.col("set_id") == 2)
    )
    return sets.filter(F.col("reject").isNull() & is_template)


def flow_templates(sets: DataFrame) -> DataFrame:
    """One row per field of every template record (options templates give none)."""
    return template_sets(sets).select("exporter", "seq", "version", "domain", "set_index", "body").mapInArrow(
        flow_codec.parse_templates, flow_codec.TEMPLATE_SCHEMA
    )


# Position of a set (and template record) inside the capture order of one
# exporter: seq, then set, then record within the set. Any sequence number fits.
def _position(record: Column) -> Column:
    return F.struct("seq", "set_index", record.alias("record_in_set"))


TEMPLATE_KEY = ["exporter", "version", "domain", "template_id"]


def template_ranges(template_fields: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Validity ranges of template layouts per exporter, version, domain and id.

    Each definition is valid from its position until the next definition of
    the same key. Consecutive definitions with the same layout (templates are
    re-sent periodically) collapse into one range, so the range table stays as
    small as the number of real layout changes. A datagram captured twice
    gives each of its fields once. Only template rows pass
    through the window, never data. With ``elements`` each layout also
    carries ``float_kinds`` (float32/float64 or null per field), looked up in
    the broadcast element table, so float fields can be rendered while records
    are cut.
    """
    fields = template_fields
    if elements is not None:
        dim = element_dimension(elements)
        fields = fields.join(dim, ["enterprise_id", "field_id"], "left").withColumn(
            "kind", F.when(F.col("type").isin("float32", "float64"), F.col("type"))
        )
    else:
        fields = fields.withColumn("kind", F.lit(None).cast("string"))
    layouts = (
        fields.groupBy(*TEMPLATE_KEY, "seq", "set_index", "record_in_set")
        .agg(F.array_sort(F.collect_set(
            F.struct("field_index", "enterprise_id", "field_id", "length", "kind"))).alias("f"))
        .select(
            *TEMPLATE_KEY,
            _position(F.col("record_in_set")).alias("pos"),
            F.col("f.enterprise_id").alias("enterprise_ids"),
            F.col("f.field_id").alias("field_ids"),
            F.col("f.length").alias("lengths"),
            F.col("f.kind").alias("float_kinds"),
        )
    )
    w = Window.partitionBy(*TEMPLATE_KEY).orderBy("pos")
    layout = F.struct("enterprise_ids", "field_ids", "lengths")
    marked = layouts.withColumn("_changed", F.coalesce(F.lag(layout).over(w) != layout, F.lit(True)))
    marked = marked.withColumn("_run", F.sum(F.col("_changed").cast("int")).over(w))
    marked = marked.withColumn("_next", F.lead("pos").over(w))
    ranges = marked.groupBy(*TEMPLATE_KEY, "_run").agg(
        F.min("pos").alias("valid_from"),
        F.max_by("_next", "pos").alias("valid_to"),
        F.first("enterprise_ids").alias("enterprise_ids"),
        F.first("field_ids").alias("field_ids"),
        F.first("lengths").alias("lengths"),
        F.first("float_kinds").alias("float_kinds"),
    ).drop("_run")
    # Field offsets within a record and the record length, for layouts of
    # fixed-length fields (computed on the small range table, not the data).
    lengths = F.col("lengths")
    return ranges.withColumns({
        "variable": F.array_contains(lengths, F.lit(VARIABLE_LENGTH)),
        "record_length": F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x),
        "offsets": F.transform(lengths, lambda x, i: F.aggregate(F.slice(lengths, 1, i), F.lit(0), lambda a, b: a + b)),
    })


def range_definitions(ranges: DataFrame) -> DataFrame:
    """The template definitions that start each range, as template field rows.

    Feeding these back to ``template_ranges`` gives the same ranges, so a
    stream can keep just them as its template state: one definition per real
    layout change instead of every re-sent template.
    """
    base = ranges.select(
        *TEMPLATE_KEY,
        "valid_from.*",
        F.posexplode(F.arrays_zip("enterprise_ids", "field_ids", "lengths")).alias("field_index", "f"),
    )
    return base.select(
        "exporter", "seq", "version", "domain", "set_index", "record_in_set", "template_id",
        F.col("field_index").cast("int").alias("field_index"),
        F.col("f.enterprise_ids").alias("enterprise_id"),
        F.col("f.field_ids").alias("field_id"),
        F.col("f.lengths").alias("length"),
    )


def data_sets_with_templates(sets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each data set with the latest earlier template of its id (as-of join).

    Equality on exporter, version, domain and template id, then the range
    condition ``valid_from < position < valid_to``. Data sets without an
    earlier template are dropped. The range table is the output of an
    aggregation, so adaptive execution measures it at run time and broadcasts
    it when it is small (no extra pass to count it); otherwise this is a
    sort-merge join on the template key whose skewed keys (a busy exporter)
    adaptive execution splits.
    """
    data = sets.filter(F.col("reject").isNull() & (F.col("set_id") >= FIRST_DATA_SET_ID)).select(
        "exporter", "seq", "version", "domain", "set_index",
        F.col("set_id").alias("template_id"),
        _position(F.lit(0)).alias("pos"),
        "body",
    )
    r = ranges
    cond = (
        (data["exporter"] == r["exporter"]) & (data["version"] == r["version"])
        & (data["domain"] == r["domain"]) & (data["template_id"] == r["template_id"])
        & (r["valid_from"] < data["pos"]) & (r["valid_to"].isNull() | (data["pos"] < r["valid_to"]))
    )
    return data.join(r, cond, "inner").select(
        data["exporter"], data["seq"], data["version"], data["set_index"], data["body"],
        r["enterprise_ids"], r["field_ids"], r["lengths"], r["float_kinds"],
        r["variable"], r["record_length"], r["offsets"],
    )


_SET_KEYS = ["exporter", "seq", "version", "set_index"]
_LAYOUT = ["enterprise_ids", "field_ids", "lengths", "offsets", "float_kinds"]


def cut_records(joined: DataFrame) -> DataFrame:
    """One row per data record, with its layout and its bytes.

    Fixed layouts are cut in Spark: the record count is the set length over
    the record length (trailing padding dropped), each record is a
    ``substring`` of the set and each field a ``substring`` of the record at
    its offset; the explodes and the slicing fuse into code-generated stages,
    so set bytes are not copied per row. Layouts with variable-length fields
    go through a small pandas UDF that walks the length prefixes and returns
    the field bytes of each record; its input is null for every other set.
    """
    body, reclen, var = F.col("body"), F.col("record_length"), F.col("variable")
    walked = flow_codec.variable_records(F.when(var, body), F.when(var, F.col("lengths")))
    sets = joined.select(*_SET_KEYS, *_LAYOUT, "variable", "record_length", "body", walked.alias("_walked"))
    count = F.when(var, F.size("_walked")).when(reclen > 0, F.floor(F.octet_length(body) / reclen)).cast("int")
    numbered = sets.select(
        "*", F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1))).alias("record_index")
    )
    return numbered.select(
        *_SET_KEYS, *_LAYOUT, "variable", "record_index",
        F.when(~var, F.substring(body, F.col("record_index") * reclen + 1, reclen)).alias("_record"),
        F.when(var, F.element_at("_walked", F.col("record_index") + 1)).alias("_fields"),
    )


def flow_records(joined: DataFrame) -> DataFrame:
    """One row per field of every data record."""
    fields = cut_records(joined).select(
        *_SET_KEYS, "record_index", "variable", "_record", "_fields",
        F.posexplode(F.arrays_zip(*_LAYOUT)).alias("field_index", "f"),
    )
    raw = F.when(
        F.col("variable"), F.element_at("_fields", F.col("field_index") + 1)
    ).otherwise(F.substring("_record", F.col("f.offsets") + 1, F.col("f.lengths")))
    kind = F.col("f.float_kinds")
    shaped = fields.select(
        *_SET_KEYS,
        F.col("record_index").cast("int").alias("record_index"),
        F.col("field_index").cast("int").alias("field_index"),
        F.col("f.enterprise_ids").alias("enterprise_id"),
        F.col("f.field_ids").alias("field_id"),
        raw.alias("raw"),
        kind.alias("_kind"),
    )
    return shaped.withColumn(
        "float_text", flow_codec.float_texts(F.when(F.col("_kind").isNotNull(), F.col("raw")), F.col("_kind"))
    ).drop("_kind")


def flow_fields(datagrams: DataFrame, elements: DataFrame) -> DataFrame:
    """Raw field rows (before naming) of all v9 and IPFIX data records, plus version."""
    sets = flow_sets(datagrams)
    ranges = template_ranges(flow_templates(sets), elements)
    joined = data_sets_with_templates(sets, ranges)
    return flow_records(joined)


# ------------------------------------------------------------------ common columns

# Standard fields that give each common column, with their least and most bytes.
COMMON_FIELDS = {
    "src_addr": {8: (4, 4), 27: (16, 16)},
    "dst_addr": {12: (4, 4), 28: (16, 16)},
    "src_port": {7: (1, 2)},
    "dst_port": {11: (1, 2)},
    "protocol": {4: (1, 1)},
    "packets": {2: (1, 8)},
    "bytes": {1: (1, 8)},
}
COMMON_COLUMNS = ["exporter", "seq", "version", "set_index", "record_index", *COMMON_FIELDS]


def common_columns(records: DataFrame) -> DataFrame:
    """Addresses, ports, protocol and counters of v9 and IPFIX data records, one row each.

    The first field of a record that is of the right kind and length gives the
    value. Records are never taken apart into field rows, so nothing is grouped.
    """
    cut = F.transform(
        F.arrays_zip("offsets", "lengths"), lambda f: F.substring(F.col("_record"), f["offsets"] + 1, f["lengths"])
    )
    wanted = [i for fields in COMMON_FIELDS.values() for i in fields]
    fields = records.withColumn("raw", F.when(F.col("variable"), F.col("_fields")).otherwise(cut)).withColumn(
        "given",
        F.filter(
            F.arrays_zip("enterprise_ids", "field_ids", "raw"),
            lambda f: (f["enterprise_ids"] == 0) & f["field_ids"].isin(wanted),
        ),
    )

    def first(name: str) -> Column:
        def fits(f: Column) -> Column:
            found = F.lit(False)
            for field, (least, most) in COMMON_FIELDS[name].items():
                found = found | ((f["field_ids"] == field) & F.octet_length(f["raw"]).between(least, most))
            return found

        return F.get(F.filter("given", fits), F.lit(0))["raw"]

    picked = fields.select(*COMMON_COLUMNS[:5], *[first(name).alias(name) for name in COMMON_FIELDS])
    return picked.select(
        "exporter", "seq", "version", "set_index", F.col("record_index").cast("int").alias("record_index"),
        *[net.ip_text(name).alias(name) for name in ("src_addr", "dst_addr")],
        *[net.unsigned_long(name).cast("int").alias(name) for name in ("src_port", "dst_port", "protocol")],
        *[net.unsigned_int(name).alias(name) for name in ("packets", "bytes")],
    )


def flows_all_versions(datagrams: DataFrame) -> DataFrame:
    """Flow records of every export version with the same columns (``COMMON_COLUMNS``)."""
    fixed = flows_fixed(datagrams).select(
        "exporter", "seq", "version", F.lit(0).alias("set_index"), F.col("flow_index").alias("record_index"),
        "src_addr", "dst_addr", "src_port", "dst_port", "protocol",
        *[F.col(c).cast("decimal(20,0)").alias(c) for c in ("packets", "bytes")],
    )
    sets = flow_sets(datagrams)
    joined = data_sets_with_templates(sets, template_ranges(flow_templates(sets)))
    return fixed.unionByName(common_columns(cut_records(joined)))


# ------------------------------------------------------------------ values

INT_SIZES = {"unsigned8": 1, "unsigned16": 2, "unsigned32": 4, "unsigned64": 8,
             "signed8": 1, "signed16": 2, "signed32": 4, "signed64": 8}
# Seconds between the NTP epoch (1900) and the Unix epoch (1970).
NTP_UNIX_OFFSET = 2208988800


def element_dimension(elements: DataFrame) -> DataFrame:
    """One (name, type) per (enterprise, field id); a key listed twice keeps one entry."""
    return elements.groupBy("enterprise_id", "field_id").agg(
        F.min_by("name", F.struct("name", "type")).alias("name"),
        F.min_by("type", F.struct("name", "type")).alias("type"),
    )


def field_value(raw: Column, typ: Column, float_text: Column) -> Column:
    """Field bytes as text by element type; bad lengths and unknown types give hex."""
    n = F.octet_length(raw)
    hexed = net.lower_hex(raw)
    out = F.when(typ.isNull(), hexed)
    for t, size in INT_SIZES.items():
        ok = (typ == t) & (n >= 1) & (n <= size)
        if t.startswith("unsigned"):
            out = out.when(ok, net.unsigned_int(raw).cast("string"))
        else:
            out = out.when(ok, net.signed_int(raw, n).cast("string"))
    secs_ntp = F.conv(F.hex(F.substring(raw, 1, 4)), 16, 10).cast("bigint")
    frac = F.conv(F.hex(F.substring(raw, 5, 4)), 16, 10).cast("decimal(38,0)")
    ntp_micros = (secs_ntp - F.lit(NTP_UNIX_OFFSET)) * F.lit(1_000_000) + F.floor(
        frac * F.lit(1_000_000) / F.lit(1 << 32)
    ).cast("bigint")
    out = (
        out.when((typ == "float32") & (n == 4), float_text)
        .when((typ == "float64") & (n == 8), float_text)
        .when((typ == "boolean") & (n == 1) & (hexed == "01"), F.lit("true"))
        .when((typ == "boolean") & (n == 1) & (hexed == "02"), F.lit("false"))
        .when((typ == "macAddress") & (n == 6), net.mac_text(raw))
        .when((typ == "ipv4Address") & (n == 4), net.ipv4_text(raw))
        .when((typ == "ipv6Address") & (n == 16), net.ipv6_text(raw))
        .when(typ == "string", utf8_text(raw))
        .when(typ == "octetArray", hexed)
        .when((typ == "dateTimeSeconds") & (n == 4), (net.unsigned_long(raw) * F.lit(1_000_000)).cast("string"))
        .when((typ == "dateTimeMilliseconds") & (n == 8), (net.unsigned_int(raw) * F.lit(1000)).cast("decimal(38,0)").cast("string"))
        .when(typ.isin("dateTimeMicroseconds", "dateTimeNanoseconds") & (n == 8), ntp_micros.cast("string"))
    )
    return out.otherwise(hexed)


def name_fields(fields: DataFrame, elements: DataFrame) -> DataFrame:
    """Join field rows to element names and types, and decode their values."""
    dim = element_dimension(elements)
    named = fields.join(dim, ["enterprise_id", "field_id"], "left")
    return named.withColumn("value", field_value(F.col("raw"), F.col("type"), F.col("float_text"))).drop("float_text")


def record_documents(fields: DataFrame) -> DataFrame:
    """One JSON document per data record: field name (or id) to decoded value.

    Grouping is by record, a group of one record's fields.
    """
    key = F.coalesce(F.col("name"), F.concat(F.col("enterprise_id").cast("string"), F.lit(":"),
                                             F.col("field_id").cast("string")))
    docs = fields.groupBy("exporter", "seq", "set_index", "record_index").agg(
        F.map_from_entries(F.collect_list(F.struct(key.alias("k"), F.col("value").alias("v")))).alias("fields")
    )
    return docs.select("exporter", "seq", "set_index", "record_index", F.to_json("fields").alias("document"))


# ------------------------------------------------------------------ whole datagrams

# Fields of fixed-layout records that messages carry.
FIXED_FIELDS = [
    "src_addr", "dst_addr", "next_hop", "input", "output", "packets", "bytes", "first_ms", "last_ms", "src_port",
    "dst_port", "tcp_flags", "protocol", "tos", "src_as", "dst_as", "src_mask", "dst_mask",
]


def datagram_rejects(datagrams: DataFrame, sets: DataFrame) -> DataFrame:
    """Datagrams that give no flows, counted per exporter and reason. ``sets`` are those of the IPFIX messages."""
    reasons = datagrams.select("exporter", fixed_reject_reason(F.col("payload")).alias("reason")).unionByName(
        sets.select("exporter", F.col("reject").alias("reason"))
    )
    return reasons.where("reason IS NOT NULL").groupBy("exporter", "reason").agg(F.count("*").alias("datagrams"))


def datagram_documents(datagrams: DataFrame, sets: DataFrame, ranges: DataFrame, elements: DataFrame) -> DataFrame:
    """Each valid datagram of any version with its flow records nested in their order, as maps to text.

    Fixed layouts give named fields without nulls, templates give
    ``enterprise:field`` keys, of which the first in a record counts. Datagrams
    without data records, or without templates for them, have an empty list. A
    datagram captured twice gives one row. Groups are as large as one datagram.
    """
    fixed = flows_fixed(datagrams).select(
        "exporter", "seq", F.lit(0).alias("set_index"), F.col("flow_index").alias("record_index"),
        F.filter(
            F.array(*[F.struct(F.lit(name).alias("key"), F.col(name).cast("string").alias("value")) for name in FIXED_FIELDS]),
            lambda field: field["value"].isNotNull(),
        ).alias("fields"),
    )
    named = name_fields(flow_records(data_sets_with_templates(sets, ranges)), elements)
    key = F.concat_ws(":", "enterprise_id", "field_id").alias("key")
    layout = named.groupBy("exporter", "seq", "set_index", "record_index").agg(
        F.array_sort(F.collect_set(F.struct("field_index", key, "value"))).alias("fields")
    )
    first = F.filter("fields", lambda field, i: F.array_position("fields.key", field["key"]) == i + 1)
    layout = layout.withColumn("fields", F.transform(first, lambda field: F.struct(field["key"], field["value"])))

    records = fixed.unionByName(layout).select(
        "exporter", "seq", F.struct("set_index", "record_index", "fields").alias("record"),
        F.lit(None).cast("int").alias("version"), F.lit(None).cast("string").alias("reject"),
    )
    payload = F.col("payload")
    heads = datagrams.select(
        "exporter", "seq", flow_version(payload).alias("version"), fixed_reject_reason(payload).alias("reject")
    ).unionByName(sets.where("reject IS NOT NULL").select("exporter", "seq", "version", "reject"))
    whole = heads.unionByName(records, allowMissingColumns=True).groupBy("exporter", "seq").agg(
        F.max("version").alias("version"), F.max("reject").alias("reject"), F.array_sort(F.collect_set("record")).alias("records")
    )
    return whole.where("reject IS NULL").select(
        "exporter", "seq", peer_address("exporter").alias("source"), "version",
        F.transform("records", lambda record: F.map_from_entries(record["fields"])).alias("records"),
    )
