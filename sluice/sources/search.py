"""Follow a search index: documents of a time range, page by page.

An index answers a search with one page at most. Each page asks for what comes
after the last document of the page before, by its sort values, until none is
left, so a range may hold any number of documents. Days are searched side by
side by Spark's tasks.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.sinks.tables import append_once
from sluice.sources.http import Transport, urllib_transport
from sluice.sources.jdbc import KeyValue
from sluice.streaming.state import HighWaterMark


def search(send: Transport, url: str, body: dict, attempts: int = 10) -> list[dict]:
    """The hits of one search, asked again while the index does not answer."""
    request = {"url": url, "method": "POST", "headers": {"Content-Type": "application/json"}, "body": json.dumps(body)}
    for _ in range(attempts):
        status, answer = send(request)
        if status == 200:
            return json.loads(answer)["hits"]["hits"]
    raise OSError(f"status {status} after {attempts} attempts: {url}")


def search_pages(send: Transport, url: str, query: dict, sort: list[dict], size: int, attempts: int = 10) -> Iterator[list[dict]]:
    """All pages of a search. ``sort`` must tell any two documents apart, or some could be skipped."""
    body = {"query": query, "sort": sort, "size": size}
    while hits := search(send, url, body, attempts):
        yield hits
        body = body | {"search_after": hits[-1]["sort"]}


def documents_by_day(
    spark: SparkSession, url: str, day_key: str, tie_key: str, days: list[str], size: int = 1000,
    transport_factory: Callable[[], Transport] = urllib_transport, attempts: int = 10,
) -> DataFrame:
    """``day, document`` for every document of the days, as JSON text.

    Every day is a search of its own with an inclusive time range. ``tie_key``
    is a field that differs between documents of one day. A search that keeps
    failing fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = transport_factory()
        for day in (day for batch in batches for day in batch.column("day").to_pylist()):
            query = {"range": {day_key: {"gte": day, "lte": day}}}
            for hits in search_pages(send, url, query, [{day_key: "asc"}, {tie_key: "asc"}], size, attempts):
                documents = [json.dumps(hit["_source"], ensure_ascii=False) for hit in hits]
                yield pa.RecordBatch.from_pydict({"day": [day] * len(hits), "document": documents})

    asked = spark.createDataFrame([(day,) for day in days], "day string").repartitionByRange(max(1, len(days)), "day")
    return asked.mapInArrow(run, "day string, document string")


def follow_index(
    spark: SparkSession, url: str, day_key: str, tie_key: str, shape: Callable[[DataFrame], DataFrame], table: str, marks: HighWaterMark,
    size: int = 1000, transport_factory: Callable[[], Transport] = urllib_transport, location: str | None = None,
) -> list[str]:
    """Add the documents of days after the last one read to a catalog table; returns those days.

    Days are texts such as ``2026-03-02``. The newest day in the index ends the
    run, so it should be complete; documents that arrive for a day already read
    are not fetched. The last day is saved after the write. A run that stops
    before that is repeated, and replaces what it had written.
    """
    mark, send = marks.get(url), transport_factory()
    query = {"range": {day_key: {"gt": mark.text}}} if mark else {"match_all": {}}
    ends = [search(send, url, {"query": query, "sort": [{day_key: order}], "size": 1}) for order in ("asc", "desc")]
    if not ends[0]:
        return []
    first, last = (dt.date.fromisoformat(hits[0]["_source"][day_key]) for hits in ends)
    days = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    found = shape(documents_by_day(spark, url, day_key, tie_key, days, size, transport_factory))
    append_once(found, table, f"after {mark.text}" if mark else "from the start", location)
    marks.save(url, KeyValue(last.isoformat(), "string"))
    return days
