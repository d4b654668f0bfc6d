"""Send messages to a topic so that each is there exactly once.

Tasks send their rows and report what they sent; the driver then makes all of a
batch visible at once, or drops it if a task failed. A topic remembers which
batches it has, so a batch that comes again after a restart is not sent twice.
This is a Spark data source written in Python, so any DataFrame with a column
``value`` can be written to any topic that keeps to :class:`Topic`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from sluice.sources.ranges import file_system


class Topic(Protocol):
    """Where messages go. Objects are sent to tasks, so they open connections only when used."""

    def send(self, batch: str, messages: Iterator[str]) -> str:
        """Send messages that nobody sees yet; the receipt tells the driver which they are."""

    def commit(self, batch: str, receipts: list[str]) -> None:
        """Make what the receipts name visible, all at once, and remember the batch."""

    def abort(self, batch: str, receipts: list[str]) -> None:
        """Forget what the receipts name."""

    def has(self, batch: str) -> bool:
        """Whether the batch has been committed."""


@dataclass
class Sent(WriterCommitMessage):
    receipt: str


class _MessageWriter(DataSourceWriter):
    def __init__(self, topic: Topic, batch: str):
        self.topic, self.batch = topic, batch

    def write(self, iterator: Iterator[Row]) -> Sent:
        return Sent(self.topic.send(self.batch, (row["value"] for row in iterator)))

    def commit(self, messages: list[Sent | None]) -> None:
        self.topic.commit(self.batch, [m.receipt for m in messages if m is not None])

    def abort(self, messages: list[Sent | None]) -> None:
        self.topic.abort(self.batch, [m.receipt for m in messages if m is not None])


def send_messages(messages: DataFrame, topic: Topic, batch: str) -> bool:
    """Send the column ``value`` of every row as one batch; returns whether the batch was new.

    If a task fails for good, nothing of the batch is visible and the error is
    raised. A batch without rows is committed too.
    """
    if topic.has(batch):
        return False
    format_name = f"topic_{uuid.uuid4().hex}"

    class Messages(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema, overwrite) -> DataSourceWriter:
            return _MessageWriter(topic, batch)

    # Spark looks formats up in the session of the rows and in the active one, which differ in some streams.
    for session in (messages.sparkSession, SparkSession.active()):
        try:
            session.dataSource.register(Messages)
        except AnalysisException as error:
            if error.getCondition() != "DATA_SOURCE_ALREADY_EXISTS":
                raise
    messages.select(F.col("value").cast("string").alias("value")).write.format(format_name).mode("append").save()
    return True


def topic_sink(topic: Topic, shape: Callable[[DataFrame], DataFrame], job: str) -> Callable[[DataFrame, int], None]:
    """A sink of collection jobs: ``shape`` makes messages of each batch, sent under the batch's number."""
    return lambda batch, batch_id: send_messages(shape(batch), topic, f"{job}-{batch_id}") and None


@dataclass
class FolderTopic:
    """A topic kept as files in a folder that all tasks can reach, for services that fetch their messages.

    Tasks write files of one message per line. A batch is one small file that
    names them, put in place by a rename; files that no batch names don't count.
    """

    folder: str

    def _open(self):
        system, path = file_system(self.folder)
        for part in ("messages", "batches"):
            system.create_dir(f"{path}/{part}", recursive=True)
        return system, path

    def send(self, batch: str, messages: Iterator[str]) -> str:
        system, path = self._open()
        name = f"{uuid.uuid4().hex}.jsonl"
        with system.open_output_stream(f"{path}/messages/{name}") as out:
            for message in messages:
                out.write(json.dumps({"value": message}).encode() + b"\n")
        return name

    def commit(self, batch: str, receipts: list[str]) -> None:
        system, path = self._open()
        with system.open_output_stream(f"{path}/{batch}.new") as out:
            out.write("".join(json.dumps({"batch": batch, "file": name}) + "\n" for name in receipts).encode())
        system.move(f"{path}/{batch}.new", f"{path}/batches/{batch}.json")

    def abort(self, batch: str, receipts: list[str]) -> None:
        """Nothing to do: files count only once a batch names them."""

    def has(self, batch: str) -> bool:
        system, path = self._open()
        return system.get_file_info(f"{path}/batches/{batch}.json").is_file

    def read(self, spark: SparkSession) -> DataFrame:
        """``batch, value`` of all committed messages."""
        self._open()
        named = spark.read.schema("batch string, file string").json(f"{self.folder}/batches")
        sent = spark.read.schema("value string").json(f"{self.folder}/messages").select("value", F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"))
        return sent.join(named, "file").select("batch", "value")
