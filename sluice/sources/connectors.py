"""Connector-backed sources: shaping of records from message brokers, stores and services.

Each reader here builds the connector's options; the connector jars and the
services themselves are deployment dependencies. What the collector does to
the records after the connector delivers them is plain DataFrame code, written
against the connector's output schema so it can be run on any DataFrame of
that shape.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructType, TimestampType)

from sluice.functions.text import is_blank, utf8_text
from sluice.functions.wire import json_string
from sluice.operators import filters
from sluice.operators.envelope import envelope
from sluice.session import scratch_dir
from sluice.sources.http import urllib_transport
from sluice.sources.search import search_pages

# ------------------------------------------------------------------ Kafka and Pulsar


def read_kafka(spark: SparkSession, brokers: str, topics: str, group: str | None = None,
               read_from: str = "oldest", kerberos: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream; offsets are committed in the checkpoint after each write."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest" if read_from == "oldest" else "latest")
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    for k, v in (kerberos or {}).items():
        reader = reader.option(f"kafka.{k}", v)
    return reader.load()


def kafka_records(messages: DataFrame) -> DataFrame:
    """Kafka messages (connector schema) as envelopes with an empty source.

    Only the value is used; the message timestamp is the collect time. Values
    that are blank after removing white space are rejected.
    """
    records = envelope(
        messages,
        message=utf8_text(F.col("value")),
        collect_time=F.col("timestamp"),
        eqpt_ip=F.lit(""),
    )
    return filters.reject_when(records, is_blank(F.col("message")), "blank")


def read_pulsar(spark: SparkSession, service_url: str, topics: str, group: str | None = None) -> DataFrame:
    reader = spark.readStream.format("pulsar").option("service.url", service_url).option("topics", topics)
    if group:
        reader = reader.option("subscriptionName", group)
    return reader.load()


def pulsar_records(messages: DataFrame) -> DataFrame:
    """Pulsar messages as envelopes: the payload as text."""
    return envelope(messages, message=F.col("value").cast("string"), collect_time=F.col("publishTime"),
                    eqpt_ip=F.lit(""))


# ------------------------------------------------------------------ MongoDB


def read_mongodb(spark: SparkSession, uri: str, database: str, collection: str) -> DataFrame:
    return (
        spark.read.format("mongodb")
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .load()
    )


KEPT_TYPES = (BooleanType, IntegerType, LongType, DoubleType, TimestampType)


def mongo_documents(docs: DataFrame) -> DataFrame:
    """Documents with top-level bool, int32, int64, double and datetime kept; the rest as text.

    Strings stay as they are; sub-documents and arrays become compact JSON in
    stored key order.
    """
    cols = []
    for f in docs.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, KEPT_TYPES):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, (StructType, ArrayType, MapType)):
            # Null members stay in the text, as the stored document has them.
            cols.append(F.to_json(c, {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return docs.select(*cols)


# ------------------------------------------------------------------ HBase


def read_hbase(spark: SparkSession, zookeeper: str, table: str, columns: str) -> DataFrame:
    """Cells of a table through the HBase Spark connector (rowkey, family, qualifier, value)."""
    return (
        spark.read.format("org.apache.hadoop.hbase.spark")
        .option("hbase.zookeeper.quorum", zookeeper)
        .option("hbase.table", table)
        .option("hbase.columns.mapping", columns)
        .load()
    )


def hbase_rows(cells: DataFrame) -> DataFrame:
    """One record per row key holding all its cells, sorted by family then qualifier.

    Grouping is by row key, a group the size of one table row.
    """
    return cells.groupBy("rowkey").agg(
        F.sort_array(
            F.collect_list(F.struct("family", "qualifier", utf8_text(F.col("value")).alias("value")))
        ).alias("cells")
    )


# ------------------------------------------------------------------ Redis


def redis_values(entries: DataFrame) -> DataFrame:
    """Key-value entries as (key, type, value_json).

    ``entries`` has ``key, type, value`` (strings), ``items`` (list, set),
    ``fields`` (hash) and ``scored`` (sorted set: member and score), as a
    partitioned key scan delivers them. Lists keep their order, sets are
    sorted, sorted sets are ordered by score then member.
    """
    v = (
        F.when(F.col("type") == "string", json_string(F.col("value")))
        .when(F.col("type") == "list", F.to_json(F.col("items")))
        .when(F.col("type") == "set", F.to_json(F.sort_array(F.col("items"))))
        .when(F.col("type") == "hash", F.to_json(F.col("fields")))
        .when(
            F.col("type") == "zset",
            F.to_json(
                F.transform(
                    F.array_sort(
                        F.transform(F.col("scored"), lambda x: F.struct(x["score"].alias("s"), x["member"].alias("m")))
                    ),
                    lambda x: F.struct(x["m"].alias("member"), x["s"].alias("score")),
                )
            ),
        )
    )
    return entries.select("key", "type", v.alias("value_json"))


# ------------------------------------------------------------------ Elasticsearch


def read_elastic(spark: SparkSession, nodes: str, index: str, query: str | None = None) -> DataFrame:
    reader = spark.read.format("org.elasticsearch.spark.sql").option("es.nodes", nodes)
    if query:
        reader = reader.option("es.query", query)
    return reader.load(index)


def elastic_slice(docs: DataFrame, time_key: str | None = None, start=None, end=None,
                  offset_key: str | None = None, lo=None, hi=None) -> DataFrame:
    """Documents by the search reader's modes, in priority order.

    With a time key and bounds: the inclusive time range, compared by day.
    Else with an offset key: the half-open key range ``[lo, hi)``. Else every
    document (a full scan; pair it with a seen-keys table so a growing index is
    not re-emitted).
    """
    if time_key and start is not None and end is not None:
        day = F.to_date(F.col(time_key))
        return docs.filter((day >= F.to_date(F.lit(start))) & (day <= F.to_date(F.lit(end))))
    if offset_key and lo is not None:
        cond = F.col(offset_key) >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col(offset_key) < F.lit(hi))
        return docs.filter(cond)
    return docs


def key_range_requests(spark: SparkSession, key: str, lowest: int | None, highest: int | None,
                       size: int = 1000) -> DataFrame:
    """One search request for every range of ``size`` keys: ``range_start, request_json``.

    Ranges start at multiples of ``size`` and are half open, so each document
    is asked for once. No keys give no requests.
    """
    first, last = (0, 0) if lowest is None else (lowest // size * size, highest + 1)
    start = F.col("id").cast("string")
    query = F.concat(
        F.lit('{"query":{"bool":{"filter":[{"range":{' + json.dumps(key) + ':{"gte":'), start,
        F.lit(',"lt":'), (F.col("id") + size).cast("string"), F.lit('}}}]}},"size":' + str(size) + "}"),
    )
    return spark.range(first, last, size).select(F.col("id").alias("range_start"), query.alias("request_json"))


def search_documents(requests: DataFrame, url: str, transport_factory=urllib_transport, attempts: int = 10,
                     tie_key: str = "_id") -> tuple[DataFrame, DataFrame]:
    """(answers, rejects) of search requests over key ranges; an answer lists its ``documents`` as JSON texts.

    Pages are asked for until a range has no more documents, however many share
    a key; ``tie_key`` tells those apart. Columns beside the request are passed
    to the transport. A search that keeps failing makes its request a reject.
    """

    def run(batches):
        send = transport_factory()
        for batch in batches:
            for row in batch.to_pylist():
                body = json.loads(row["request_json"])
                key = next(iter(body["query"]["bool"]["filter"][0]["range"]))
                found, reject = [], None
                try:
                    sort = [{key: "asc"}, {tie_key: "asc"}]
                    for hits in search_pages(lambda asked, row=row: send(row | asked), url, body["query"], sort, body["size"], attempts):
                        found += [json.dumps(hit["_source"], ensure_ascii=False) for hit in hits]
                except OSError as error:
                    found, reject = None, str(error)
                made = [[row["range_start"]], [row["request_json"]], [found], [reject]]
                kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.string()]
                columns = [pa.array(c, kind) for c, kind in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["range_start", "request_json", "documents", "reject"])

    # Written once: reading both results must not send a request again.
    schema = "range_start long, request_json string, documents array<string>, reject string"
    path = f"{scratch_dir(requests.sparkSession, 'searched')}/rows"
    requests.mapInArrow(run, schema).write.parquet(path)
    searched = requests.sparkSession.read.schema(schema).parquet(path)
    return searched.where("reject IS NULL").drop("reject"), searched.where("reject IS NOT NULL").drop("documents")
