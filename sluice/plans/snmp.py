"""Jobs over SNMP poll answers and traps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import wire
from sluice.operators import snmp
from sluice.operators.envelope import envelope
from sluice.session import prepare_session, read_table
from sluice.sinks.tables import stored


def snmp_poll_to_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Poll answers as table rows, appended to a catalog table and read from it.

    Table rows have their index as a tag and inherit sysName. Without a name
    the rows go to a new table.
    """
    prepare_session(spark)
    rows = snmp.snmp_table(
        read_table(spark, data_dir, "varbinds"),
        read_table(spark, data_dir, "snmp_fields"),
        index_as_tag=True,
        inherit_tags=["sysName"],
    )
    return stored(rows, table or "snmp_rows", new=table is None)


def snmp_traps_to_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each received trap folded into one map, keyed by trap id."""
    prepare_session(spark)
    return snmp.snmp_traps(read_table(spark, data_dir, "trap_varbinds"))


def to_wire_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trap envelopes serialised as wire JSON, the map encoded as a JSON string."""
    traps = snmp_traps_to_kafka(spark, data_dir)
    records = envelope(traps, message="message", eqpt_ip="source").drop("collect_time", "collect_ip")
    return records.select(
        "trap_id",
        wire.to_wire_json(records, fields=["message", "eqpt_ip", "collect_expmatch"]).alias("wire_json"),
    )
