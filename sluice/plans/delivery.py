"""Delivery report per hour and device vendor, from application event logs.

Event rows become log records (``event_type props``) from 32 source
addresses; the collector rejects blank text and ``view`` records, tags
``error`` records, enriches by address with a device table built from the
nation list, and counts records in, delivered and delivered as errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import enrich, filters, stats
from sluice.operators.envelope import envelope
from sluice.session import prepare_session, read_table

ADDRESS_PREFIX = "10.0.0."
SOURCE_COUNT = 32


def event_records(events: DataFrame) -> DataFrame:
    """Events as log records: value, a source address and the event time."""
    return envelope(
        events,
        message=F.concat_ws(" ", "event_type", "props"),
        collect_time=F.col("ts").cast("timestamp"),
        eqpt_ip=F.concat(F.lit(ADDRESS_PREFIX), (F.col("user_id") % SOURCE_COUNT).cast("string")),
    ).withColumn("collected_at", F.col("ts").cast("timestamp"))


def nation_devices(nation: DataFrame) -> DataFrame:
    """One device per nation: address by nation key, vendor by nation name."""
    return nation.select(
        F.concat(F.lit(ADDRESS_PREFIX), F.col("n_nationkey").cast("string")).alias("eqpt_ip"),
        F.col("n_name").alias("vendor"),
        *[F.lit(None).cast("string").alias(c) for c in enrich.DEVICE_FIELDS[1:]],
    )


def delivery_by_vendor(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Reject blank and ``view`` records, tag ``error`` ones, enrich, count per hour and vendor."""
    records = filters.reject_when(records, ~F.col("message").rlike(r"\S"), "blank")
    records = filters.regex_discard(records, "^view ", reason="discarded")
    records = filters.regex_tag(records, "^error ")
    enriched, _ = enrich.vendor_enrich(
        records.select("collected_at", "eqpt_ip", "_error", "collect_expmatch"), devices
    )
    return stats.delivery_counts(
        enriched, [stats.hour_text("collected_at").alias("hour"), "vendor"]
    ).select("hour", "vendor", "records_in", "delivered", "errors")


def vendor_hourly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    events = read_table(spark, data_dir, "events").select("ts", "user_id", "event_type", "props")
    devices = nation_devices(read_table(spark, data_dir, "nation"))
    return delivery_by_vendor(event_records(events), devices)


# The same report in SQL, used by the tests as an independent statement of it.
VENDOR_HOURLY_DELIVERY_SQL = """
WITH rec AS (
  SELECT concat_ws(' ', event_type, props) AS v,
         '10.0.0.' || CAST(user_id % 32 AS VARCHAR) AS ip,
         strftime(ts, '%Y%m%d%H') AS hour
  FROM events
), tagged AS (
  SELECT hour, ip,
         (trim(v) = '' OR regexp_matches(v, '^view ')) AS rej,
         regexp_matches(v, '^error ') AS flag
  FROM rec
), dev AS (
  SELECT '10.0.0.' || CAST(n_nationkey AS VARCHAR) AS ip, n_name AS vendor FROM nation
)
SELECT t.hour, d.vendor,
       count(*) AS records_in,
       count(*) FILTER (WHERE NOT rej) AS delivered,
       count(*) FILTER (WHERE NOT rej AND flag) AS errors
FROM tagged t LEFT JOIN dev d ON t.ip = d.ip
GROUP BY t.hour, d.vendor
"""
