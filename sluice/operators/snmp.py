"""SNMP: poll answers to table rows, and traps to one map per trap.

The same OIDs are answered poll after poll, so each different one is matched to
its field once, and answers are joined with the result. Rows are then assembled
by one aggregation keyed by agent, poll, table and index, a group bounded by
the number of fields.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import net
from sluice.functions.common import let
from sluice.functions.text import utf8_text


def match_fields(varbinds: DataFrame, fields: DataFrame) -> DataFrame:
    """The field of every different OID: ``oid, _field``; OIDs of no field are left out.

    A field of a table takes the OIDs below its own, a scalar field its own OID
    alone. The longest field OID wins.
    """
    parts = F.split("oid", r"\.")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    asked = varbinds.select("oid").distinct().select("oid", F.explode(prefixes).alias("field_oid"))
    known = fields.select(
        "field_oid",
        F.coalesce("snmp_table", F.lit("")).alias("snmp_table"),
        F.col("field_name").alias("name"),
        F.col("field_oid_index_suffix").alias("suffix"),
        F.coalesce("field_is_tag", F.lit(False)).alias("is_tag"),
        F.col("field_conversion").alias("conversion"),
    )
    fits = (F.col("snmp_table") == "") == (F.col("oid") == F.col("field_oid"))
    field = F.struct(F.length("field_oid").alias("length"), *known.columns)
    return asked.join(known, "field_oid").where(fits).groupBy("oid").agg(F.max(field).alias("_field"))


def oid_index(oid: Column, field: Column) -> Column:
    """The OID after its field prefix, minus the field's index suffix when it ends with it."""
    suffix = field["suffix"]

    def strip(rest: Column) -> Column:
        cut = suffix.isNotNull() & (F.length(suffix) > 0) & rest.endswith(suffix)
        return F.when(cut, F.substring(rest, F.lit(1), F.length(rest) - F.length(suffix))).otherwise(rest)

    rest = F.when(field["snmp_table"] == "", F.lit("")).otherwise(
        F.substring(oid, F.length(field["field_oid"]) + 2, F.lit(1 << 20))
    )
    return let(rest, strip)


def _decimal_text(d: Column) -> Column:
    """A decimal as its shortest text with at least one fraction digit, never with an exponent."""
    size = F.abs(d)
    whole = F.floor(size).cast("decimal(38,0)").cast("string")
    # One is added so that small fractions keep their leading zeros in any SQL mode.
    fraction = F.regexp_replace(F.substring_index((size % 1 + 1).cast("string"), ".", -1), "(?<=.)0+$", "")
    return F.concat(F.when(d < 0, "-").otherwise(""), whole, F.lit("."), fraction)


def convert_value(num: Column, raw: Column, conversion: Column, conversions: set[str]) -> Column:
    """Field text by conversion: int, float(d), hwaddr, ipaddr or none.

    Bad numeric text reads as 0; an address of the wrong length is null (the
    field is dropped). ``conversions`` lists the distinct conversions in use,
    so only their expressions are generated.
    """

    def by_text(text: Column) -> Column:
        number = F.coalesce(num.cast("decimal(38,10)"), F.trim(text).try_cast("decimal(38,10)"))
        return let(number, lambda n: _converted(num, raw, text, n, conversion, conversions))

    return let(utf8_text(raw), by_text)


def _converted(num, raw, text, number, conversion, conversions) -> Column:
    out = F.when(conversion.isNull() | (conversion == ""), F.coalesce(num.cast("string"), text))
    if "int" in conversions:
        truncated = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number))
        out = out.when(conversion == "int", F.coalesce(truncated.cast("decimal(38,0)"), F.lit(0)).cast("string"))
    for conv in sorted(conversions):
        m = re.fullmatch(r"float\((\d+)\)", conv or "")
        if m or conv == "float":
            digits = int(m.group(1)) if m else 0
            factor = F.lit(Decimal(1).scaleb(-digits))
            scaled = F.coalesce(number, F.lit(0).cast("decimal(38,10)")) * factor
            out = out.when(conversion == conv, let(scaled, _decimal_text))
    if "hwaddr" in conversions:
        out = out.when(conversion == "hwaddr", F.when(raw.isNotNull(), net.mac_text(raw)))
    if "ipaddr" in conversions:
        out = out.when(conversion == "ipaddr", net.ip_text(raw))
    return out


def snmp_table(varbinds: DataFrame, fields: DataFrame, index_as_tag: bool = True,
               inherit_tags: list[str] = ("sysName",)) -> DataFrame:
    """One row per agent, poll, table and OID index, with tags and field values.

    Repeated answers count once; answers with neither a number nor bytes are
    skipped. Table rows inherit the listed scalar tags of the same agent and
    poll, and carry their index as a tag if asked for.
    """
    conversions = {r[0] for r in fields.select("field_conversion").distinct().collect() if r[0]}
    answers = (
        # Matched before the shuffle, where few fields are a broadcast join.
        varbinds.where("num IS NOT NULL OR bytes IS NOT NULL")
        .join(match_fields(varbinds, fields), "oid")
        # Answers stored twice are whole-row copies, so a plain distinct removes
        # them. Hash-partitioning by (agent, poll) first lets the distinct, the
        # row aggregation and the poll window below share this one shuffle.
        .repartition("agent", "polled_at")
        .distinct()
    )
    values = answers.select(
        "agent",
        "polled_at",
        F.col("_field.snmp_table").alias("snmp_table"),
        oid_index(F.col("oid"), F.col("_field")).alias("oid_index"),
        F.col("_field.name").alias("name"),
        F.col("_field.is_tag").alias("is_tag"),
        F.nullif(
            convert_value(F.col("num"), F.col("bytes"), F.col("_field.conversion"), conversions), F.lit("")
        ).alias("value"),
    )
    entry = F.struct("name", "value")
    has_value = F.col("value").isNotNull()
    # The (agent, poll) partitioning serves the row aggregation (its keys
    # include agent and poll) and the window that hands the scalar tags of a
    # poll to that poll's table rows. A poll is bounded by the number of
    # fields and indexes, so even the most-polled agent spreads over many
    # partitions.
    grouped = (
        values.groupBy("agent", "polled_at", "snmp_table", "oid_index")
        .agg(
            F.map_from_entries(F.collect_list(F.when(has_value & F.col("is_tag"), entry))).alias("tags"),
            F.map_from_entries(F.collect_list(F.when(has_value & ~F.col("is_tag"), entry))).alias("fields"),
        )
        .filter((F.size("tags") + F.size("fields")) > 0)
    )
    inherit = list(inherit_tags or [])
    if inherit:
        wanted = F.array(*[F.lit(t) for t in inherit])
        poll = Window.partitionBy("agent", "polled_at")
        scalar_tags = F.when(
            F.col("snmp_table") == "", F.map_filter("tags", lambda k, v: F.array_contains(wanted, k))
        )
        grouped = grouped.withColumn("_inherited", F.first(scalar_tags, ignorenulls=True).over(poll)).withColumn(
            "tags",
            F.when(
                (F.col("snmp_table") != "") & F.col("_inherited").isNotNull(),
                F.map_concat("_inherited", "tags"),
            ).otherwise(F.col("tags")),
        )
    if index_as_tag:
        with_index = F.map_concat("tags", F.create_map(F.lit("index"), F.col("oid_index")))
        grouped = grouped.withColumn("tags", F.when(F.col("snmp_table") != "", with_index).otherwise(F.col("tags")))
    return grouped.select(
        F.col("agent").alias("agent_host"),
        F.col("polled_at").alias("timestamp"),
        "snmp_table",
        "oid_index",
        "tags",
        "fields",
    )


# Type tags written into trap keys; Null gets an empty tag, every other type
# is reported as UnknownType.
TRAP_TYPE_TAGS = ["OctetString", "ObjectIdentifier", "TimeTicks", "Integer"]


def trap_binding(oid: Column, typ: Column, num: Column, raw: Column) -> Column:
    """One binding of a trap as (key, value)."""
    tag = F.when(typ.isin(TRAP_TYPE_TAGS), typ).when(typ == "Null", F.lit("")).otherwise(F.lit("UnknownType"))
    key = F.concat(F.lit("oid:"), oid, F.lit("("), tag, F.lit(")"))
    value = (
        F.when(typ.isin("OctetString", "ObjectIdentifier"), F.coalesce(utf8_text(raw), F.lit("")))
        .when(typ == "Null", F.lit(""))
        .otherwise(F.coalesce(num.cast("string"), F.lit("0")))
    )
    return F.struct(key.alias("k"), value.alias("v"))


def peer_host(address: Column) -> Column:
    """An ``address:port`` without its port (text before the last ':')."""
    return F.when(F.instr(address, ":") > 0, F.regexp_extract(address, r"^(.*):[^:]*$", 1)).otherwise(address)


def snmp_traps(bindings: DataFrame) -> DataFrame:
    """One map per trap: sender, community, version and one typed key per binding."""
    grouped = bindings.groupBy("trap_id").agg(
        F.first("address").alias("address"),
        F.first("community").alias("community"),
        F.first("version").alias("version"),
        F.map_from_entries(
            F.collect_list(trap_binding(F.col("oid"), F.col("type"), F.col("num"), F.col("bytes")))
        ).alias("_bindings"),
    )
    header = F.create_map(
        F.lit("Address"), F.col("address"),
        F.lit("Community"), F.coalesce(F.col("community"), F.lit("")),
        F.lit("SnmpVersion"), F.col("version").cast("string"),
    )
    return grouped.select(
        "trap_id",
        peer_host(F.col("address")).alias("source"),
        F.map_concat("_bindings", header).alias("message"),
    )
