"""Collection statistics: records read and delivered per job and hour.

Counts are partial aggregates (map-side combine) followed by one small
shuffle on the group keys, so a hot job or device does not skew the stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hour_text(ts) -> Column:
    """A timestamp as ``yyyyMMddHH`` (session time zone, UTC for all jobs)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "yyyyMMddHH")


def hourly_in(df: DataFrame, time_col: str = "collected_at", keys=("job",)) -> DataFrame:
    """Records read per key and hour, counted before any rejection."""
    return (
        df.groupBy(*keys, hour_text(time_col).alias("hour"))
        .agg(F.count(F.lit(1)).alias("records_in"))
    )


def hourly_out(df: DataFrame, sinks=("file", "kafka"), time_col: str = "collected_at",
               keys=("job",)) -> DataFrame:
    """Accepted records delivered per key, sink type and hour.

    Every sink receives every accepted record, so the count is taken once and
    repeated per sink type after the aggregation (no join).
    """
    counts = (
        df.filter(F.col("_error").isNull())
        .groupBy(*keys, hour_text(time_col).alias("hour"))
        .agg(F.count(F.lit(1)).alias("records_out"))
    )
    return counts.select(
        *keys,
        F.explode(F.array(*[F.lit(s) for s in sinks])).alias("sink_type"),
        "hour",
        "records_out",
    )


def delivery_counts(df: DataFrame, keys: list) -> DataFrame:
    """records_in, delivered and errors (delivered and flagged) per key."""
    ok = F.col("_error").isNull()
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(ok).alias("delivered"),
        F.count_if(ok & F.coalesce(F.col("collect_expmatch"), F.lit(False))).alias("errors"),
    )


def run_totals(reports: DataFrame) -> DataFrame:
    """Per job: total read, sent per sink type, and the sorted set of nodes.

    The per-sink sums are a second aggregation over exploded sink entries,
    joined back on the job key; both sides are one row per job.
    """
    read = reports.groupBy("job").agg(
        F.sum(F.coalesce(F.col("read_count"), F.lit(0))).cast("long").alias("read_total"),
        F.sort_array(F.collect_set("node")).alias("nodes"),
    )
    sent = (
        reports.select("job", F.explode("sinks").alias("s"))
        # A sink entry without a type cannot be a map key; it is left out.
        .filter(F.col("s.sink_type").isNotNull())
        .groupBy("job", F.col("s.sink_type").alias("sink_type"))
        .agg(F.sum(F.coalesce(F.col("s.sent"), F.lit(0))).cast("long").alias("sent"))
        .groupBy("job")
        .agg(F.map_from_entries(F.collect_list(F.struct("sink_type", "sent"))).alias("sent"))
    )
    return (
        read.join(sent, "job", "left")
        .select(
            "job",
            "read_total",
            F.coalesce(F.col("sent"), F.create_map().cast("map<string,bigint>")).alias("sent"),
            "nodes",
        )
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and smallest/largest first-column key of each table."""
    parts = []
    for name, df in tables.items():
        key = F.col(df.columns[0]).cast("long")
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(key).alias("min_key"),
                F.max(key).alias("max_key"),
            ).select(F.lit(name).alias("table_name"), "row_count", "min_key", "max_key")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
