"""Catalog table sinks: the default envelope table, mapped tables and load labels."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.filters import accepted
from sluice.session import checkpoint_root

ENVELOPE_TEXT_COLUMNS = ["collect_time", "collect_ip", "eqpt_ip", "collect_expmatch", "message"]


def ensure_envelope_table(spark: SparkSession, table: str) -> None:
    """Create the default five-text-column envelope table when it is missing."""
    cols = ", ".join(f"{c} STRING" for c in ENVELOPE_TEXT_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def ensure_label_table(spark: SparkSession, table: str, location: str | None = None) -> str:
    labels = f"{table}__loads"
    where = f" LOCATION '{location.rstrip('/')}/{labels}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {labels} (label STRING) USING parquet{where}")
    return labels


def load_once(rows: DataFrame, table: str, label: str, location: str | None = None) -> bool:
    """Append ``rows`` to ``table`` unless a load with ``label`` already happened.

    The label (derived from the batch and partition) is recorded after the
    data is in, so a repeated batch finds it and adds nothing. Returns whether
    rows were loaded.
    """
    spark = rows.sparkSession
    labels = ensure_label_table(spark, table, location)
    if spark.table(labels).filter(F.col("label") == label).limit(1).count():
        return False
    rows.write.insertInto(table)
    spark.createDataFrame([(label,)], "label string").write.insertInto(labels)
    return True


LOAD_COLUMN = "load_label"


def replace_load(rows: DataFrame, table: str, label: str, location: str | None = None) -> None:
    """Write ``rows`` as the load ``label`` of a catalog table, in place of an earlier load of that label.

    A table made here keeps each load in a partition of its own, named by the
    column ``load_label``. However often a load is stopped and repeated, its rows
    are there once.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        writer = rows.limit(0).withColumn(LOAD_COLUMN, F.lit("")).write.partitionBy(LOAD_COLUMN)
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{table}")
        writer.saveAsTable(table)
    view = f"load_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    quoted = label.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({LOAD_COLUMN} = '{quoted}') SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def append_once(rows: DataFrame, table: str, label: str, location: str | None = None) -> None:
    """Append to a catalog table once per label, however often the load is stopped and repeated.

    Tables that were not made by :func:`replace_load` have no partition per load
    and rely on the labels of :func:`load_once`.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table) and LOAD_COLUMN not in spark.table(table).columns:
        load_once(rows, table, label, location)
    else:
        replace_load(rows, table, label, location)


def write_envelope_table(rows: DataFrame, table: str, label: str, staging: str | None = None) -> bool:
    """Accepted records, already in the five-column text layout, loaded once per label.

    With ``staging`` (a shared folder) the rows are first written there as
    files and the table is loaded from them, so the load reads a finished,
    fixed set of files and a retried load sees the same rows.
    """
    spark = rows.sparkSession
    ensure_envelope_table(spark, table)
    ok = accepted(rows) if "_error" in rows.columns else rows
    ok = ok.select(*ENVELOPE_TEXT_COLUMNS)
    if staging:
        path = f"{staging.rstrip('/')}/{label}"
        ok.write.mode("overwrite").parquet(path)
        ok = spark.read.parquet(path)
    return load_once(ok, table, label)


def ensure_day_table(spark: SparkSession, table: str) -> None:
    """Create the day-partitioned envelope table (five text fields and ``day``) when missing."""
    cols = ", ".join(f"{c} STRING" for c in ENVELOPE_TEXT_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, day DATE) USING parquet PARTITIONED BY (day)")


def load_by_day(rows: DataFrame, table: str, job: str, batch_id: int) -> int:
    """Load accepted rows into the day-partitioned table, one label per batch and day.

    A label already loaded is skipped, so replaying a batch adds nothing.
    Returns the number of day partitions loaded.
    """
    from sluice.sinks.messages import doris_label

    spark = rows.sparkSession
    ensure_day_table(spark, table)
    ok = (accepted(rows) if "_error" in rows.columns else rows).select(*ENVELOPE_TEXT_COLUMNS, "day").persist()
    loaded = 0
    try:
        days = sorted(r.day for r in ok.select("day").distinct().collect())
        for i, day in enumerate(days):
            label = doris_label(job, batch_id, int(day.strftime("%Y%m%d")) if day else i)
            loaded += load_once(ok.filter(F.col("day") == F.lit(day)), table, label)
    finally:
        ok.unpersist()
    return loaded


def append_to_table(rows: DataFrame, table: str, location: str | None = None) -> None:
    """Append to a catalog table, creating it from the rows' schema when missing.

    ``location`` places a new table's files in a chosen folder (an external
    table, for example below the shared checkpoint root) instead of the
    warehouse.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        rows.write.insertInto(table)
    elif location:
        rows.write.option("path", f"{location.rstrip('/')}/{table}").saveAsTable(table)
    else:
        rows.write.saveAsTable(table)


def stored(rows: DataFrame, table: str, new: bool = False) -> DataFrame:
    """Append rows to a catalog table and return the table.

    ``new`` makes a table of its own for this call, named after ``table``, with
    its files below the shared checkpoint folder.
    """
    spark = rows.sparkSession
    if not new:
        append_to_table(rows, table)
        return spark.table(table)
    name = f"{table}_{uuid.uuid4().hex[:12]}"
    append_to_table(rows, name, f"{checkpoint_root(spark)}/tables")
    return spark.table(name)
