"""Relational sources: catalog listing, templated reads in key ranges, high-water marks.

One reader serves every dialect. The dialect table says how to list tables
and which JDBC driver to load; the statement is the user's SQL template with
``$TABLE$`` replaced by each table name. Reads are split into key ranges with
about equal numbers of rows, never growing pages, so each row is read once
however many tasks share the work. Keys may be numbers, texts or times; rows
without a key belong to the first range. The same functions run over any ``SqlSource``: a JDBC connection in
production, or Spark SQL views of the same tables.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How each supported database lists its tables, and its JDBC driver.
DIALECTS = {
    "mysql": ("com.mysql.cj.jdbc.Driver",
              "SELECT table_name AS name FROM information_schema.tables WHERE table_schema = DATABASE()"),
    "doris": ("com.mysql.cj.jdbc.Driver",
              "SELECT table_name AS name FROM information_schema.tables WHERE table_schema = DATABASE()"),
    "dm": ("dm.jdbc.driver.DmDriver", "SELECT table_name AS name FROM user_tables"),
    "oracle": ("oracle.jdbc.OracleDriver", "SELECT table_name AS name FROM user_tables"),
    "postgre": ("org.postgresql.Driver", "SELECT tablename AS name FROM pg_tables WHERE schemaname = 'public'"),
    "mssql": ("com.microsoft.sqlserver.jdbc.SQLServerDriver", "SELECT name FROM sysobjects WHERE xtype = 'U'"),
}
TABLE_TOKEN = "$TABLE$"


#: A read gets a range for so many rows, and this many ranges at least.
ROWS_PER_RANGE, LEAST_RANGES = 1_000_000, 8


class KeyValue(NamedTuple):
    """A key as Spark writes it and its Spark type, such as ``("7", "bigint")``."""

    text: str
    kind: str


class SqlSource:
    """Where statements run: ``query(sql)`` gives a DataFrame, ``tables()`` the catalog."""

    #: What stands around a name that is not a plain identifier.
    quotes = "``"

    def quoted(self, name: str) -> str:
        """A table name as statements need it: dated names may hold hyphens."""
        if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_$]*", name):
            return name
        return self.quotes[0] + name + self.quotes[1]

    def literal(self, value: KeyValue) -> str:
        """A key as statements need it."""
        if value.kind == "string":
            return "'" + value.text.replace("'", "''") + "'"
        if value.kind in ("date", "timestamp", "timestamp_ntz"):
            return f"{'DATE' if value.kind == 'date' else 'TIMESTAMP'} '{value.text}'"
        return value.text

    def query(self, sql: str, predicates: list[str] | None = None) -> DataFrame:
        """Rows of a statement, in one partition per predicate if there are any."""
        raise NotImplementedError

    def tables(self) -> DataFrame:
        raise NotImplementedError

    def cuts(self, sql: str, key: str, ranges: int) -> list[KeyValue]:
        """Keys in ascending order that part the rows with a key into about even ranges."""
        tiles = f"SELECT {key} AS k, NTILE({ranges}) OVER (ORDER BY {key}) AS part FROM ({sql}) b WHERE {key} IS NOT NULL"
        found = self.query(f"SELECT part, MIN(k) AS k FROM ({tiles}) t GROUP BY part").toDF("part", "k")
        return key_values(found.orderBy("part").select("k"))[1:]


def key_values(keys: DataFrame) -> list[KeyValue]:
    """The values of a one-column table, which may have any name and case."""
    kind = keys.schema[0].dataType.simpleString()
    return [KeyValue(r[0], kind) for r in keys.toDF("k").select(F.col("k").cast("string")).collect() if r[0] is not None]


@dataclass
class JdbcSource(SqlSource):
    spark: SparkSession
    dialect: str
    url: str
    properties: dict = field(default_factory=dict)
    fetchsize: int = 1000

    @property
    def quotes(self) -> str:
        return {"mysql": "``", "doris": "``", "mssql": "[]"}.get(self.dialect, '""')

    def literal(self, value: KeyValue) -> str:
        if self.dialect == "mssql" and value.kind.startswith(("date", "timestamp")):
            return f"CAST('{value.text}' AS {'DATE' if value.kind == 'date' else 'DATETIME2'})"
        if self.dialect in ("mysql", "doris") and value.kind == "string":
            return super().literal(KeyValue(value.text.replace("\\", "\\\\"), value.kind))
        return super().literal(value)

    def _props(self) -> dict:
        props = {"driver": DIALECTS[self.dialect][0], "fetchsize": str(self.fetchsize)}
        props.update(self.properties)
        return props

    def query(self, sql, predicates=None):
        return self.spark.read.jdbc(self.url, f"({sql}) q", predicates=predicates, properties=self._props())

    def tables(self):
        return self.query(DIALECTS[self.dialect][1])


@dataclass
class SparkSqlSource(SqlSource):
    """Statements run by Spark SQL over the session's tables and views."""

    spark: SparkSession

    def literal(self, value: KeyValue) -> str:
        if value.kind == "string":
            return "'" + value.text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return super().literal(value)

    def query(self, sql, predicates=None):
        df = self.spark.sql(sql)
        out = df.filter(predicates[0]) if predicates else df
        for predicate in (predicates or [])[1:]:
            out = out.unionAll(df.filter(predicate))
        return out

    def tables(self):
        return self.spark.sql("SHOW TABLES").select(F.col("tableName").alias("name"))

    def cuts(self, sql, key, ranges):
        """Taken from a random sample of bounded size, as a ranking of all rows would run in one task."""
        keys = self.spark.sql(f"SELECT {key} AS k FROM ({sql}) b WHERE {key} IS NOT NULL")
        sample = key_values(keys.orderBy(F.rand(7)).limit(200 * ranges).orderBy("k"))
        return sample[:: max(1, len(sample) // ranges)][1:]


def range_predicates(key: str, cuts: list[str]) -> list[str]:
    """Half-open key ranges between ascending ``cuts``; each row falls in exactly one.

    The outer ranges are open, so keys outside the cuts are covered too, and
    rows without a key belong to the first one.
    """
    cuts = [cut for i, cut in enumerate(cuts) if i == 0 or cut != cuts[i - 1]]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(cuts, cuts[1:], strict=False)]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *inner, f"{key} >= {cuts[-1]}"]


def wanted_tables(source: SqlSource, names: list[str]) -> list[str]:
    """The wanted names that exist in the source catalog (case-insensitive)."""
    present = {r[0].lower() for r in source.tables().select("name").collect()}
    return [n for n in names if n.lower() in present]


def read_in_ranges(source: SqlSource, sql: str, key: str | None, ranges: int | None = None) -> DataFrame:
    """Rows of a statement, read in key ranges of about even numbers of rows."""
    if not key:
        return source.query(sql)
    if ranges is None:
        rows = source.query(f"SELECT COUNT(*) AS n FROM ({sql}) b").first()[0]
        ranges = max(LEAST_RANGES, -(-int(rows) // ROWS_PER_RANGE))
    cuts = [source.literal(cut) for cut in source.cuts(sql, key, ranges)]
    return source.query(sql, range_predicates(key, cuts))


def read_tables(source: SqlSource, tables: list[str], sql_template: str, key: str | None = None,
                ranges: int | None = None, with_table: bool = False) -> DataFrame | None:
    """Rows of the template statement for every wanted table that exists, in key ranges."""
    out = None
    for t in wanted_tables(source, tables):
        df = read_in_ranges(source, sql_template.replace(TABLE_TOKEN, source.quoted(t)), key, ranges)
        if with_table:
            df = df.withColumn("source_table", F.lit(t))
        out = df if out is None else out.unionByName(df)
    return out


def incremental_read(source: SqlSource, table: str, key: str, mark: KeyValue | None, columns: str = "*",
                     ranges: int | None = None) -> tuple[DataFrame | None, KeyValue | None]:
    """Rows with ``mark < key <= max(key)`` and the new mark to save after the write.

    The upper bound is taken when the run starts, so rows arriving during the
    run wait for the next one and are never skipped. Without a mark, rows
    without a key are read too; such rows that arrive later are not.
    """
    base = f"SELECT {columns} FROM {source.quoted(table)}"
    after = f"{key} > {source.literal(mark)}" if mark else None
    newest = key_values(source.query(f"SELECT MAX({key}) AS hi FROM ({base}) b" + (f" WHERE {after}" if after else "")))
    if not newest:
        if after:
            return None, mark
        rows = source.query(base)  # no row has a key
        return (None, None) if rows.isEmpty() else (rows, None)
    upto = f"{key} <= {source.literal(newest[0])}"
    where = f"{after} AND {upto}" if after else f"{upto} OR {key} IS NULL"
    return read_in_ranges(source, f"{base} WHERE {where}", key, ranges), newest[0]


# ------------------------------------------------------------------ dated tables

# Table-name date formats: the collector's names and their strftime patterns.
DATE_FORMATS = {
    "YYYYMMDD": "%Y%m%d", "YYYY-MM-DD": "%Y-%m-%d", "YYYY_MM_DD": "%Y_%m_%d",
    "YYYYMM": "%Y%m", "YYYY-MM": "%Y-%m", "YYYY_MM": "%Y_%m", "YYYY": "%Y",
}


def _add(d: dt.date, unit: str, n: int) -> dt.date:
    if unit == "day":
        return d + dt.timedelta(days=n)
    if unit == "month":
        m = d.month - 1 + n
        return dt.date(d.year + m // 12, m % 12 + 1, 1)
    if unit == "year":
        return dt.date(d.year + n, 1, 1)
    raise ValueError(f"unknown unit {unit!r}")


def dated_table_names(prefix: str, start: dt.date, fmt: str, unit: str, gap: int, as_of: dt.date) -> list[str]:
    """Names of the periods from ``start`` stepping by ``gap`` units that ended before ``as_of``.

    Periods step from the start of the first period, so month ends never
    drift. ``gap`` must be at least 1.
    """
    if gap < 1:
        raise ValueError("gap must be at least 1")
    if fmt not in DATE_FORMATS:
        raise ValueError(f"unknown date format {fmt!r}")
    if unit == "month":
        start = start.replace(day=1)
    elif unit == "year":
        start = start.replace(month=1, day=1)
    names, period = [], start
    while _add(period, unit, 1) <= as_of:
        names.append(prefix + period.strftime(DATE_FORMATS[fmt]))
        period = _add(period, unit, gap)
    return names
