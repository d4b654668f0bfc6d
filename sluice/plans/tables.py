"""Jobs over source tables and collector reports: counts, pages and totals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.ids import mssql_uuid as mssql_uuid_text
from sluice.operators import paging, stats
from sluice.session import prepare_session, read_table
from sluice.sinks.tables import LOAD_COLUMN, append_once, replace_load
from sluice.sources import jdbc
from sluice.streaming.state import HighWaterMark

SOURCE_TABLES = ["orders", "customer", "supplier", "part", "nation", "region"]


def table_counts(spark: SparkSession, data_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Row count and key bounds of each source table."""
    prepare_session(spark)
    return stats.table_counts({t: read_table(spark, data_dir, t) for t in tables})


def ordinal_page(spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """Orders numbered by key from 1; one page by offset and limit."""
    prepare_session(spark)
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    return paging.ordinal_page(orders, "o_orderkey", offset, limit).select(
        F.col("row_number").cast("bigint").alias("row_number"), "o_orderkey"
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read and sent per sink over all node reports of each job."""
    prepare_session(spark)
    return stats.run_totals(read_table(spark, data_dir, "collector_reports"))


def mssql_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 payload bytes of each datagram rendered as a SQL Server identifier."""
    prepare_session(spark)
    d = read_table(spark, data_dir, "datagrams")
    value = F.when(F.octet_length("payload") >= 16, F.substring("payload", 1, 16))
    return d.select("exporter", "seq", mssql_uuid_text(value).alias("uuid"))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"min(CAST({k} AS BIGINT)) AS min_key, max(CAST({k} AS BIGINT)) AS max_key FROM {t}"
    for t, k in [("orders", "o_orderkey"), ("customer", "c_custkey"), ("supplier", "s_suppkey"),
                 ("part", "p_partkey"), ("nation", "n_nationkey"), ("region", "r_regionkey")]
)

ORDINAL_PAGE_SQL = """
SELECT row_number, o_orderkey FROM (
  SELECT row_number() OVER (ORDER BY o_orderkey) AS row_number, o_orderkey FROM orders
) WHERE row_number BETWEEN 101 AND 150
"""


# ------------------------------------------------------------------ relational sources

PAGED_TEMPLATE = "SELECT o_orderkey, o_totalprice, o_orderstatus FROM $TABLE$ WHERE o_orderstatus = 'F'"


def paged_read(source: jdbc.SqlSource, tables=("orders",), template: str = PAGED_TEMPLATE,
               key: str = "o_orderkey", ranges: int | None = None) -> DataFrame:
    """Rows of a templated statement over each wanted table, read in key-range partitions."""
    return jdbc.read_tables(source, list(tables), template, key, ranges)


def incremental_to_table(source: jdbc.SqlSource, table: str, key: str, target: str, marks: HighWaterMark,
                         ranges: int | None = None, location: str | None = None) -> int:
    """One poll: read rows past the saved mark, append them, then save the new mark.

    A load is named by the mark it starts from. A run that stops before it has
    saved its mark is repeated from there, and replaces what it had written.
    Returns the number of rows appended.
    """
    mark = marks.get(table)
    rows, new_mark = jdbc.incremental_read(source, table, key, mark, "*", ranges)
    if rows is None:
        return 0
    label = f"{table} after {mark.text}" if mark else f"{table} from the start"
    append_once(rows, target, label, location)
    marks.save(table, new_mark)
    loaded = source_rows(rows.sparkSession, target)
    return loaded.where(F.col(LOAD_COLUMN) == label).count() if LOAD_COLUMN in loaded.columns else rows.count()


def source_rows(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table as it is now, whatever its files were when it was last read."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def copy_database(source: jdbc.SqlSource, keys: dict[str, str | None], copies: HighWaterMark, prefix: str = "",
                  location: str | None = None, ranges: int | None = None) -> dict[str, str]:
    """Copy whole tables into catalog tables of their own; returns the copy of each table found.

    ``keys`` names the tables and the column by which each is read in parts; any
    column will do, and none reads the table in one piece. ``copies`` remembers
    finished tables, so a copy that stopped goes on with the next one and
    replaces the one it was at. Column names become lower case.
    """
    made = {}
    for table in jdbc.wanted_tables(source, list(keys)):
        target = f"{prefix}{table.lower()}"
        made[table] = target
        if copies.get(target) is None:
            rows = jdbc.read_tables(source, [table], f"SELECT * FROM {jdbc.TABLE_TOKEN}", keys[table], ranges)
            replace_load(rows.toDF(*map(str.lower, rows.columns)), target, "copy", location)
            copies.save(target, jdbc.KeyValue("done", "string"))
    return made


def united_tables(spark: SparkSession, copies: dict[str, str]) -> DataFrame:
    """The rows of several tables with all their columns and ``table_name``, null where a table lacks one."""
    out = None
    for name, table in copies.items():
        rows = source_rows(spark, table).drop(LOAD_COLUMN).select(F.lit(name.lower()).alias("table_name"), "*")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def dated_tables(source: jdbc.SqlSource, prefix: str, start: _dt.date, fmt: str, unit: str, gap: int,
                 as_of: _dt.date, columns: str = "*") -> DataFrame | None:
    """Rows of the existing dated tables for finished periods, tagged with their table."""
    names = jdbc.dated_table_names(prefix, start, fmt, unit, gap, as_of)
    return jdbc.read_tables(source, names, f"SELECT {columns} FROM $TABLE$", with_table=True)

READ_AND_SENT_PER_JOB_SQL = """
WITH r AS (
  SELECT job, sum(coalesce(read_count, 0))::BIGINT AS read_total, list_sort(list_distinct(list(node))) AS nodes
  FROM collector_reports GROUP BY job
), e AS (
  SELECT job, unnest(sinks) AS s FROM collector_reports
), s AS (
  SELECT job, s.sink_type AS sink_type, sum(coalesce(s.sent, 0))::BIGINT AS sent FROM e
  WHERE s.sink_type IS NOT NULL GROUP BY ALL
), m AS (
  SELECT job, map_from_entries(list({'k': sink_type, 'v': sent})) AS sent FROM s GROUP BY job
)
SELECT r.job, r.read_total, coalesce(m.sent, MAP {}) AS sent, r.nodes FROM r LEFT JOIN m USING (job)
"""

UUID_TEXT_PER_DATAGRAM_SQL = """
WITH h AS (SELECT exporter, seq, CASE WHEN octet_length(payload) >= 16 THEN hex(payload) END AS x FROM datagrams)
SELECT exporter, seq,
  CASE WHEN x IS NULL THEN '' ELSE
    substr(x, 7, 2) || substr(x, 5, 2) || substr(x, 3, 2) || substr(x, 1, 2) || '-' ||
    substr(x, 11, 2) || substr(x, 9, 2) || '-' || substr(x, 15, 2) || substr(x, 13, 2) || '-' ||
    substr(x, 17, 4) || '-' || substr(x, 21, 12) END AS uuid
FROM h
"""
