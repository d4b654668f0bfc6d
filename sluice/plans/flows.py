"""Jobs over captured flow-export datagrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.flowtext import protocol_name, tcp_flags_text
from sluice.operators import flows
from sluice.operators.stats import hour_text
from sluice.session import prepare_session, read_table
from sluice.sinks.tables import stored


def datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "datagrams")


def netflow_fixed_to_elastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per flow record of NetFlow v1, v5, v6 and v7 datagrams."""
    return flows.flows_fixed(datagrams(spark, data_dir))


def flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP flag mask and protocol name of every fixed-layout flow record."""
    f = netflow_fixed_to_elastic(spark, data_dir)
    return f.select(
        "exporter", "seq", "flow_index",
        tcp_flags_text("tcp_flags").alias("flags_text"),
        protocol_name("protocol").alias("protocol_name"),
    )


def flows_per_exporter_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records, packets and bytes per exporter and export hour."""
    f = netflow_fixed_to_elastic(spark, data_dir)
    hour = hour_text(F.timestamp_seconds("unix_secs"))
    return f.groupBy("exporter", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packets").cast("bigint").alias("packets"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def flow_datagram_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datagrams the decoders drop, per exporter and reason."""
    d = datagrams(spark, data_dir)
    # Only IPFIX messages can be rejected for a set id, so only they are split.
    return flows.datagram_rejects(d, flows.flow_sets(d.filter(flows.flow_version(F.col("payload")) == 10)))


def flow_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every template field defined by v9 and IPFIX datagrams."""
    t = flows.flow_templates(flows.flow_sets(datagrams(spark, data_dir)))
    return t.select(
        "exporter", "seq", "version", "domain", "template_id", "field_index", "enterprise_id", "field_id", "length"
    )


def decoded_fields(spark: SparkSession, data_dir: str, versions=(9, 10)) -> DataFrame:
    """Named and decoded fields of every data record of the given versions (v9, IPFIX).

    Datagrams of other versions are dropped before any set is split.
    """
    elements = read_table(spark, data_dir, "flow_elements")
    d = datagrams(spark, data_dir).filter(flows.flow_version(F.col("payload")).isin(list(versions)))
    return flows.name_fields(flows.flow_fields(d, elements), elements)


def netflow_v9_to_elastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of every NetFlow v9 data record."""
    f = decoded_fields(spark, data_dir, versions=(9,))
    return f.select(
        "exporter", "seq", "set_index", "record_index", "field_index", "field_id", "raw", "name", "type", "value"
    )


def ipfix_to_elastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of every IPFIX data record, enterprise fields included."""
    f = decoded_fields(spark, data_dir, versions=(10,))
    return f.select(
        "exporter", "seq", "set_index", "record_index", "field_index", "enterprise_id", "field_id", "raw",
        "name", "type", "value",
    )


def flow_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and text value of every v9 and IPFIX field."""
    return decoded_fields(spark, data_dir).select(
        "exporter", "seq", "set_index", "record_index", "field_index", "name", "type", "value"
    )


def flows_all_versions_to_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Flow records of all export versions, appended to a catalog table and read from it.

    Without a name the rows go to a new table.
    """
    return stored(flows.flows_all_versions(datagrams(spark, data_dir)), table or "flow_records", new=table is None)


def top_talkers(datagrams: DataFrame, most: int = 10) -> DataFrame:
    """The source addresses that sent the most bytes through each exporter on each day.

    Bytes are summed per datagram before its day is looked up, so the join
    moves one row per datagram and address instead of one per flow.
    """
    sent = flows.flows_all_versions(datagrams).where("src_addr IS NOT NULL").groupBy("exporter", "seq", "src_addr").agg(
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"), F.count("*").alias("flows")
    )
    days = datagrams.groupBy("exporter", "seq").agg(F.to_date(F.min("received_at")).alias("day"))
    sums = sent.join(days, ["exporter", "seq"]).groupBy("day", "exporter", "src_addr").agg(
        F.sum("bytes").cast("decimal(30,0)").alias("bytes"), F.sum("flows").alias("flows")
    )
    rank = F.row_number().over(Window.partitionBy("day", "exporter").orderBy(F.desc("bytes"), "src_addr"))
    return sums.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "day", "exporter", "rank", "src_addr", "bytes", "flows"
    )


def top_talkers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest source addresses per exporter and day."""
    return top_talkers(datagrams(spark, data_dir))
