"""File sinks: JSON Lines under hour-dated folders, and size-rolled text files.

Only accepted records are ever written: every sink filters ``_error`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import wire
from sluice.operators.filters import accepted

# Target size of a rolled output file (128 MiB).
ROLL_BYTES = 128 * 1024 * 1024


def write_json_lines(records: DataFrame, root: str, hour: Column | None = None, mode: str = "append") -> None:
    """Accepted envelopes as wire-JSON lines under ``root/hour=yyyyMMddHH/``."""
    ok = accepted(records) if "_error" in records.columns else records
    hour_col = hour if hour is not None else F.date_format(F.timestamp_millis("collect_time"), "yyyyMMddHH")
    out = ok.select(wire.to_wire_json(ok).alias("value"), hour_col.alias("hour"))
    out.write.mode(mode).partitionBy("hour").text(root)


def rolled_records_per_file(df: DataFrame, text: Column, roll_bytes: int = ROLL_BYTES) -> int:
    """Records per output file so that files close near ``roll_bytes``.

    The mean record size is that of the whole batch; Spark closes each file
    after that many records, so sizes are approximate.
    """
    mean = df.agg(F.avg(F.octet_length(text) + 1)).first()[0] or 1
    return max(1, int(roll_bytes // mean))


def write_rolling(records: DataFrame, root: str, job: Column, date: Column, text: Column,
                  roll_bytes: int = ROLL_BYTES, mode: str = "append") -> None:
    """Accepted records as text lines under ``root/date=.../job=.../``, rolled by size.

    The rebalance hint lets adaptive execution split a large date and job over
    several tasks instead of funnelling it through one, and
    ``maxRecordsPerFile`` closes files near the target size.
    """
    ok = accepted(records) if "_error" in records.columns else records
    out = ok.select(text.alias("value"), date.alias("date"), job.alias("job"))
    per_file = rolled_records_per_file(out, F.col("value"), roll_bytes)
    (
        out.hint("rebalance", "date", "job")
        .write.mode(mode)
        .option("maxRecordsPerFile", per_file)
        .partitionBy("date", "job")
        .text(root)
    )


def write_json_arrays(records: DataFrame, root: str, batch_len: int = 1000, hour: Column | None = None,
                      mode: str = "append") -> None:
    """Accepted envelopes as JSON arrays of at most ``batch_len`` records, one array per line.

    Arrays are formed inside each input partition (partition id and a running
    position), so no group is larger than ``batch_len`` and records never
    cross partitions to be batched.
    """
    if batch_len < 1:
        raise ValueError("batch_len must be at least 1")
    ok = accepted(records) if "_error" in records.columns else records
    hour_col = hour if hour is not None else F.date_format(F.timestamp_millis("collect_time"), "yyyyMMddHH")
    rows = ok.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
        hour_col.alias("hour"),
        F.struct(*[F.col(c) for c in ok.columns if c in wire.ENVELOPE_FIELDS]).alias("_doc"),
    )
    # monotonically_increasing_id counts from (partition id << 33) within each
    # partition, so the low 33 bits are the running position.
    bucket = F.floor((F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))) / F.lit(batch_len))
    arrays = rows.groupBy("_part", bucket.alias("_bucket"), "hour").agg(
        F.to_json(F.collect_list("_doc")).alias("value")
    )
    arrays.select("value", "hour").write.mode(mode).partitionBy("hour").text(root)
