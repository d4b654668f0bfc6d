"""Repeated requests, damaged files and odd escapes: nothing is lost, sent twice or ends a job."""

import io
import tarfile
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from sluice.functions.text import unescape_unicode
from sluice.operators import flows, snmp
from sluice.session import prepare_session, read_table
from sluice.sources import  http


def test_every_request_is_sent_once(spark, tmp_path):
    log = str(tmp_path / "calls")

    def transport():
        def send(request):
            with open(log, "a") as f:
                f.write(request["url"] + "\n")
            return (200, b"body") if "good" in request["url"] else (503, b"")

        return send

    requests = spark.createDataFrame([("http://good.test/",), ("http://bad.test/",)], "url string")
    ok, bad = http.http_fetch(requests, transport, attempts=10)
    assert ok.count() == 1 and bad.count() == 1 and [r["attempts"] for r in bad.collect()] == [10]
    calls = open(log).read().split()
    assert calls.count("http://good.test/") == 1 and calls.count("http://bad.test/") == 10


def test_a_lone_surrogate_takes_nothing_with_it(spark):
    prepare_session(spark)
    texts = [r"\ud83dAB", r"😀x", r"\ud83d😀", r"a\ude00B", r"é中"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(unescape_unicode("t").alias("t"))
    assert [r["t"] for r in rows.collect()] == ["�AB", "\U0001f600x", "�\U0001f600", "a�B", "é中"]


def run(batches, path, content):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"path": [path], "content": [content]})
    return [row for out in batches([batch]) for row in out.to_pylist()]


def test_decimals_are_plain_in_any_mode(spark):
    values = [Decimal("0"), Decimal("0.000000012"), Decimal("-1.50"), Decimal("120")]
    rows = spark.createDataFrame([(v,) for v in values], "d decimal(38,9)").select(snmp._decimal_text(F.col("d")).alias("t"))
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        try:
            assert [r["t"] for r in rows.collect()] == ["0.0", "0.000000012", "-1.5", "120.0"]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_templates_of_datagrams_captured_twice(spark, sf_tiny):
    prepare_session(spark)
    once = read_table(spark, sf_tiny, "datagrams")
    ranges = lambda d: flows.template_ranges(flows.flow_templates(flows.flow_sets(d)))
    assert sorted(map(str, ranges(once.unionAll(once)).collect())) == sorted(map(str, ranges(once).collect()))
