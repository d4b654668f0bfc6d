"""Message, index and relational sinks (Kafka, Pulsar, Elasticsearch, JDBC, Doris).

Connector jars for these systems are deployment dependencies. Each writer
here shapes records into the connector's input (one keyless JSON message per
record, one JSON document per record, bound-parameter rows) and passes the
options through; the shaping functions are what the tests exercise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import wire
from sluice.operators.filters import accepted

KAFKA_COMPRESSION = ("none", "gzip", "snappy", "lz4")


def kafka_messages(records: DataFrame, key_prefix: str = "") -> DataFrame:
    """Accepted envelopes as keyless Kafka messages (``value`` = wire JSON)."""
    ok = accepted(records) if "_error" in records.columns else records
    return ok.select(F.lit(None).cast("binary").alias("key"), wire.to_wire_json(ok, key_prefix).alias("value"))


def json_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Any rows as keyless JSON messages, one per row."""
    cols = columns or df.columns
    return df.select(F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def write_kafka(messages: DataFrame, brokers: str, topic: str, compression: str = "none",
                retries: int = 3) -> None:
    if compression not in KAFKA_COMPRESSION:
        raise ValueError(f"unknown compression {compression!r}")
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("kafka.compression.type", compression)
        .option("kafka.retries", str(retries))
        .save()
    )


def write_pulsar(messages: DataFrame, service_url: str, topic: str) -> None:
    messages.select("value").write.format("pulsar").option("service.url", service_url).option("topic", topic).save()


def elastic_documents(records: DataFrame) -> DataFrame:
    """Accepted envelopes as JSON documents without ids."""
    ok = accepted(records) if "_error" in records.columns else records
    return ok.select(wire.to_wire_json(ok).alias("value"))


def write_elastic(documents: DataFrame, nodes: str, index: str) -> None:
    (
        documents.write.format("org.elasticsearch.spark.sql")
        .option("es.nodes", nodes)
        .option("es.input.json", "true")
        .option("es.resource", index)
        .mode("append")
        .save()
    )


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
               batchsize: int = 1000) -> None:
    """Append rows through JDBC prepared statements (values are bound, never spliced).

    Spark inserts in batches of ``batchsize`` per task and commits each task's
    rows in one transaction (on databases with transactions), so a failed and
    retried task leaves no partial rows behind and adds each row once.
    """
    props = dict(properties or {})
    (
        rows.write.mode("append")
        .option("batchsize", batchsize)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=props)
    )


def doris_label(job: str, batch_id: int, partition_id: int) -> str:
    """A stream-load label unique to a job, batch and partition, so reloads are refused."""
    return f"{job}-{batch_id}-{partition_id}"


def write_doris(rows: DataFrame, fenodes: str, table: str, user: str, password: str,
                label_prefix: str, sep: str = "|") -> None:
    """Stream-load rows into a Doris table through the Doris Spark connector.

    Each task's load carries a label built from ``label_prefix`` (job and batch)
    and the partition, so Doris refuses a load it has already taken.
    """
    (
        rows.write.format("doris")
        .option("doris.fenodes", fenodes)
        .option("doris.table.identifier", table)
        .option("user", user)
        .option("password", password)
        .option("doris.sink.properties.column_separator", sep)
        .option("doris.sink.label.prefix", label_prefix)
        .mode("append")
        .save()
    )
