"""Jobs over change-data-capture entries: forward, unpack and type row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cdc, transforms
from sluice.session import prepare_session, read_table
from sluice.sinks.tables import stored

# Tables forwarded by the change feed job: every table of the shop schema and
# the CRM contacts table.
FORWARDED_TABLES = ["shop[.].*", "crm[.]contacts"]


def cdc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "cdc_entries")


def cdc_changes_to_kafka(spark: SparkSession, data_dir: str, table_filter=None) -> DataFrame:
    """Row changes of all tables, or of those that ``table_filter`` names, one row per entry, as given."""
    return cdc.cdc_events(cdc_entries(spark, data_dir), table_filter)


def shop_changes_to_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes of the shop tables and the CRM contacts."""
    return cdc_changes_to_kafka(spark, data_dir, FORWARDED_TABLES)


def cdc_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every changed row of every kept entry with before and after maps."""
    return cdc.row_images(cdc.cdc_events(cdc_entries(spark, data_dir)))


def replica_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes that name no row and so are missing from the table copies."""
    return cdc.changes_without_id(cdc_entries(spark, data_dir))


def cdc_row_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of every source row, appended to a catalog table and read from it.

    Without a name the versions go to a new table.
    """
    return stored(cdc.row_history(cdc_entries(spark, data_dir)), table or "row_history", new=table is None)


ORDERS_LIVE_SCHEMA = "id l, customer_id l, status s, amount f"


def coerce_columns(spark: SparkSession, data_dir: str, schema: str = ORDERS_LIVE_SCHEMA) -> DataFrame:
    """After images of shop.orders_live typed by a declared schema."""
    entries = cdc_entries(spark, data_dir).filter(
        (F.col("entrytype") == "ROWDATA") & (F.col("schemaname") == "shop") & (F.col("tablename") == "orders_live")
    )
    rows = entries.select("logfilename", "logfileoffset", F.posexplode("rowdatas").alias("row_index", "row"))
    rows = rows.filter(F.size(F.coalesce(F.col("row.afterColumns"), F.array())) > 0)
    rows = rows.select(
        "logfilename", "logfileoffset", F.col("row_index").cast("int").alias("row_index"),
        cdc.image_map(F.col("row.afterColumns")).alias("after"),
    )
    return rows.select("logfilename", "logfileoffset", "row_index", *transforms.coerce_columns(F.col("after"), schema))


FORWARDED_CHANGES_SQL = """
SELECT logfilename, logfileoffset, schemaname, tablename, eventtype, rowdatas FROM cdc_entries
WHERE entrytype = 'ROWDATA'
  AND regexp_full_match(coalesce(schemaname, '') || '.' || coalesce(tablename, ''), '(?:shop[.].*)|(?:crm[.]contacts)')
"""

ROW_IMAGES_SQL = """
WITH e AS (
  SELECT *, unnest(rowdatas) AS rd, unnest(range(0, len(rowdatas))) AS row_index
  FROM cdc_entries WHERE entrytype = 'ROWDATA'
)
SELECT logfilename, logfileoffset, CAST(row_index AS INTEGER) AS row_index, schemaname, tablename, eventtype,
  map_from_entries([{'k': c.name, 'v': c.value} for c in coalesce(rd.beforeColumns, []) if c.name IS NOT NULL]) AS "before",
  map_from_entries([{'k': c.name, 'v': c.value} for c in coalesce(rd.afterColumns, []) if c.name IS NOT NULL]) AS "after",
  [c.name for c in coalesce(rd.afterColumns, []) if coalesce(c.updated, false)] AS changed
FROM e
"""


# Typed after images of shop.orders_live: the last value of a name wins, a
# null or missing value gives the default, text that is not a number gives null.
TYPED_ORDER_IMAGES_SQL = r"""
WITH e AS (
  SELECT logfilename, logfileoffset, unnest(rowdatas) AS rd, unnest(range(0, len(rowdatas))) AS row_index
  FROM cdc_entries WHERE entrytype = 'ROWDATA' AND schemaname = 'shop' AND tablename = 'orders_live'
), v AS (
  SELECT logfilename, logfileoffset, CAST(row_index AS INTEGER) AS row_index,
    [c.value for c in rd.afterColumns if c.name = 'id'][-1] AS id,
    [c.value for c in rd.afterColumns if c.name = 'customer_id'][-1] AS customer_id,
    [c.value for c in rd.afterColumns if c.name = 'status'][-1] AS status,
    [c.value for c in rd.afterColumns if c.name = 'amount'][-1] AS amount
  FROM e WHERE len(coalesce(rd.afterColumns, [])) > 0
)
SELECT logfilename, logfileoffset, row_index,
  CASE WHEN id IS NULL THEN 0 WHEN regexp_full_match(id, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
  CASE WHEN customer_id IS NULL THEN 0
       WHEN regexp_full_match(customer_id, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
  coalesce(status, '') AS status,
  CASE WHEN amount IS NULL THEN 0.0
       WHEN regexp_full_match(amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount
FROM v
"""
