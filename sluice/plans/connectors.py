"""Jobs whose records come through connectors: Avro payloads, wide-column rows,
documents, key-value entries, search documents, HTTP responses and topics.

Each job takes the DataFrame the connector delivers (with the connector's
schema) and does the collector's work on it; the ``read_*`` functions in
``sluice.sources.connectors`` produce those DataFrames from live systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.avro import from_avro_or_fallback
from sluice.functions.wire import to_wire_json
from sluice.operators import filters
from sluice.sources import connectors
from sluice.sources.http import http_fetch
from sluice.streaming.state import SeenKeys


def decode_avro(values: DataFrame, schema_json: str, value: str = "value") -> DataFrame:
    """Decode bare Avro datums into ``message``; other values pass with ``decoded`` false."""
    message, decoded = from_avro_or_fallback(values.sparkSession, F.col(value), schema_json)
    return values.withColumn("decoded", decoded).withColumn("message", message).withColumn("raw", F.col(value))


def new_hbase_rows(cells: DataFrame, seen: SeenKeys | None = None) -> DataFrame:
    """One record per row key not read before, holding all of that row's cells."""
    rows = connectors.hbase_rows(cells)
    return seen.unseen(rows) if seen is not None else rows


def redis_keys(entries: DataFrame, seen: SeenKeys | None = None) -> DataFrame:
    """Every matching key once, with its value as JSON by type."""
    out = connectors.redis_values(entries)
    return seen.unseen(out) if seen is not None else out


def elastic_range(docs: DataFrame, time_key: str, start: str, end: str, key: str) -> DataFrame:
    """Search documents in an inclusive day range, with their source as JSON text."""
    sliced = connectors.elastic_slice(docs, time_key=time_key, start=start, end=end)
    return sliced.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in docs.columns])).alias("source_json"))


def fetched_pages(requests: DataFrame, transport, attempts: int = 10, keep=None) -> tuple[DataFrame, DataFrame]:
    """(responses, rejects) of a table of HTTP requests; ``transport`` builds one sender per task."""
    return http_fetch(requests, transport, attempts, keep=keep)


def topic_records(messages: DataFrame) -> DataFrame:
    """Topic messages as envelopes with an empty source; blank values rejected."""
    return filters.accepted(connectors.kafka_records(messages))


def relay_messages(messages: DataFrame) -> DataFrame:
    """Text payloads wrapped in the envelope, one wire-JSON message each."""
    records = connectors.pulsar_records(messages)
    return records.select(F.lit(None).cast("binary").alias("key"), to_wire_json(records).alias("value"))
