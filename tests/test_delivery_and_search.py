"""Messages that arrive once, and searches that find every page. Indexes and topics are stand-ins made for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.session import prepare_session
from sluice.sinks.delivery import FolderTopic
from sluice.sources import search


def unsteady_topic(folder):
    """A topic that fails after a part of a task's messages, as long as its folder has no file ``repaired``."""
    import os

    class Unsteady(FolderTopic):
        def send(self, batch, messages):
            def some():
                for i, message in enumerate(messages):
                    if i == 3 and not os.path.exists(f"{self.folder}/repaired"):
                        raise OSError("the topic went away")
                    yield message

            return FolderTopic.send(self, batch, some())

    return Unsteady(folder)


def index_of(path):
    """An index over a file of documents that gives 100 at a time and fails every third search."""

    def factory():
        with open(path) as lines:
            documents = [json.loads(line) for line in lines]
        turns = iter(range(10**9))

        def send(request):
            if next(turns) % 3 == 1:
                return 503, b""
            body = json.loads(request["body"])
            day = body["query"].get("range", {}).get("day", {})
            keys = [next(iter(s)) for s in body["sort"]]
            place = lambda d: [d[k] for k in keys]
            found = [d for d in documents if day.get("gte", "") <= d["day"] <= day.get("lte", "9") and d["day"] > day.get("gt", "")]
            found = sorted(found, key=place, reverse="desc" in body["sort"][0].values())
            found = [d for d in found if "search_after" not in body or place(d) > body["search_after"]]
            hits = [{"_source": d, "sort": place(d)} for d in found[: min(100, body["size"])]]
            return 200, json.dumps({"hits": {"hits": hits}}).encode()

        return send

    return factory


def test_a_key_range_gives_all_its_documents(spark):
    from sluice.sources.connectors import key_range_requests, search_documents

    prepare_session(spark)

    def factory():
        # 5,000 documents share one key, and the index fails for the range of 2,000 on.
        documents = [{"k": 7, "id": i} for i in range(5000)] + [{"k": 1500, "id": 5000}]

        def send(request):
            body = json.loads(request["body"])
            wanted = body["query"]["bool"]["filter"][0]["range"]["k"]
            if wanted["gte"] == 2000:
                return 500, b""
            found = [d for d in documents if wanted["gte"] <= d["k"] < wanted["lt"] and [d["k"], d["id"]] > body.get("search_after", [])]
            return 200, json.dumps({"hits": {"hits": [{"_source": d, "sort": [d["k"], d["id"]]} for d in found[: body["size"]]]}}).encode()

        return send

    answers, rejects = search_documents(key_range_requests(spark, "k", 0, 2500, 1000), "http://index/_search", factory, 2, "id")
    assert {r["range_start"]: len(set(r["documents"])) for r in answers.collect()} == {0: 5000, 1000: 1}
    assert [r["range_start"] for r in rejects.collect()] == [2000]


def test_fetched_answers_keep_columns_of_any_type(spark):
    from sluice.sources.http import http_fetch

    prepare_session(spark)
    requests = spark.sql("SELECT 3 AS n, DATE '2026-03-02' AS day, 1.5D AS x, 'http://a/' AS url, 'GET' AS method")
    ok, _ = http_fetch(requests, lambda: lambda request: (200, b"x"), keep=["n", "day", "x"])
    assert tuple(ok.select("n", "x", F.col("day").cast("string")).first()) == (3, 1.5, "2026-03-02")


def test_every_day_is_searched_by_a_task_of_its_own(spark):
    from sluice.sources.search import documents_by_day

    def index():
        def send(request):
            body = json.loads(request["body"])
            day = body["query"]["range"]["day"]["gte"]
            hits = [] if "search_after" in body else [{"_source": {"day": day}, "sort": [day, 1]}]
            return 200, json.dumps({"hits": {"hits": hits}}).encode()

        return send

    days = [f"2026-03-{i:02}" for i in range(1, 15)]
    found = documents_by_day(spark, "http://index.example.net", "day", "id", days, 100, index)
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.day for r in rows) == days and len({r.task for r in rows}) == len(days)
