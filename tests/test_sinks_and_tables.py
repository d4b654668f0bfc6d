import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import filters
from sluice.operators.envelope import envelope
from sluice.sinks.fan_out import fan_out
from sluice.sinks.files import write_json_lines
from sluice.sinks.tables import write_envelope_table
from sluice.sources import jdbc
from sluice.session import prepare_session


def test_fan_out_gives_every_sink_every_accepted_row(spark, tmp_path):
    prepare_session(spark)
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, "c")], "id long, t string")
    rec = filters.drop_blank(envelope(df, message="t", collect_time=F.lit(1772409600000)), "message")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    fan_out(rec, 0, [lambda d, i: write_json_lines(d, a), lambda d, i: write_json_lines(d, b)])
    for path in (a, b):
        lines = spark.read.text(path).collect()
        assert len(lines) == 2
        assert all('"message":""' not in r.value for r in lines)
        assert os.path.isdir(os.path.join(path, "hour=2026030200"))


def test_envelope_table_loads_once_per_label(spark):
    prepare_session(spark)
    rows = spark.createDataFrame([("t", "c", "e", "1", '"m"')],
                                 "collect_time string, collect_ip string, eqpt_ip string, collect_expmatch string, message string")
    assert write_envelope_table(rows, "env_once_test", "batch-0-0") is True
    assert write_envelope_table(rows, "env_once_test", "batch-0-0") is False
    assert spark.table("env_once_test").count() == 1
    assert spark.table("env_once_test").columns == ["collect_time", "collect_ip", "eqpt_ip", "collect_expmatch", "message"]


def test_range_predicates_cover_each_key_once(spark):
    rows = spark.sql("SELECT * FROM VALUES (-9), (3), (4), (4), (17), (99), (NULL) AS t(k)")
    preds = jdbc.range_predicates("k", ["3", "4", "4", "17"])
    assert [rows.filter(p).count() for p in preds] == [2, 1, 2, 2]
    assert jdbc.range_predicates("k", []) == ["1 = 1"]


def test_skewed_keys_of_any_type_are_read_in_even_parts(spark):
    # 90 % of the rows lie in a hundredth of the key range.
    spark.range(20_000).selectExpr(
        "CASE WHEN id % 10 > 0 THEN id / 2000 ELSE id / 20 END AS num",
        "CASE WHEN id % 10 > 0 THEN concat('it\\'s \\\\', id) ELSE concat('z', id) END AS txt",
        "timestamp_seconds(CASE WHEN id % 10 > 0 THEN id / 2000 ELSE id * 100 END) AS at",
        "id",
    ).toDF("NUM", "TXT", "AT", "ID").createOrReplaceTempView("skewed")
    source = jdbc.SparkSqlSource(spark)
    for key in ("num", "txt", "at"):
        cuts = [source.literal(c) for c in source.cuts("SELECT * FROM skewed", key, 8)]
        parts = [spark.table("skewed").filter(p).count() for p in jdbc.range_predicates(key, cuts)]
        assert sum(parts) == 20_000 and max(parts) < 2 * 20_000 / 8, (key, parts)
        # The ranking statement that databases run gives even parts as well.
        ranked = [source.literal(c) for c in jdbc.SqlSource.cuts(source, "SELECT * FROM skewed", key, 8)]
        assert max(spark.table("skewed").filter(p).count() for p in jdbc.range_predicates(key, ranked)) < 2_600


def test_rows_with_null_negative_and_fractional_keys_are_read_once(spark):
    spark.sql("SELECT * FROM VALUES (-1.5, 'a'), (NULL, 'b'), (-0.5, 'c'), (7.2, 'd') AS t(k, v)").createOrReplaceTempView("odd_keys")
    spark.sql("SELECT CAST(NULL AS INT) AS k, 'x' AS v").createOrReplaceTempView("no_keys")
    spark.sql("SELECT 1 AS k, 'y' AS v").createOrReplaceTempView("`day_2021-08-01`")
    source = jdbc.SparkSqlSource(spark)
    names = ["odd_keys", "no_keys", "day_2021-08-01"]
    rows = jdbc.read_tables(source, names, "SELECT * FROM $TABLE$", "k", 4)
    assert sorted(r["v"] for r in rows.collect()) == ["a", "b", "c", "d", "x", "y"]


def test_dated_names_step_finished_periods():
    names = jdbc.dated_table_names("test_", dt.date(2021, 8, 1), "YYYY-MM-DD", "day", 1, dt.date(2021, 8, 4))
    assert names == ["test_2021-08-01", "test_2021-08-02", "test_2021-08-03"]
    months = jdbc.dated_table_names("m_", dt.date(2021, 1, 31), "YYYY_MM", "month", 1, dt.date(2021, 4, 1))
    assert months == ["m_2021_01", "m_2021_02", "m_2021_03"]
    with pytest.raises(ValueError):
        jdbc.dated_table_names("x", dt.date(2021, 1, 1), "YYYY", "year", 0, dt.date(2022, 1, 1))


def test_dated_tables_skip_missing(spark):
    from sluice.plans.tables import dated_tables

    for d in ("2021_08_01", "2021_08_03"):
        spark.createDataFrame([(d,)], "v string").createOrReplaceTempView(f"dt_{d}")
    rows = dated_tables(jdbc.SparkSqlSource(spark), "dt_", dt.date(2021, 8, 1), "YYYY_MM_DD", "day", 1,
                        dt.date(2021, 8, 4))
    assert sorted(r.source_table for r in rows.collect()) == ["dt_2021_08_01", "dt_2021_08_03"]


def test_socket_payload_lines(spark):
    from sluice.operators.payloads import peer_address, split_payloads

    df = spark.createDataFrame([("[fe80::1]:514", " a \r\n\n b\t\nc"), ("10.0.0.1:514", "x")], "peer string, payload string")
    rows = split_payloads(df).select("peer", peer_address("peer").alias("s"), "line_no", "message").collect()
    assert [(r.s, r.line_no, r.message) for r in rows] == [("fe80::1", 0, "a"), ("fe80::1", 2, "b"), ("fe80::1", 3, "c"),
                                                           ("10.0.0.1", 0, "x")]


def test_day_table_loads_each_batch_and_day_once(spark):
    from sluice.sinks.tables import load_by_day

    rows = spark.createDataFrame(
        [("t1", "c", "e", "1", "m1", dt.date(2026, 3, 2)), ("t2", "c", "e", "1", "m2", dt.date(2026, 3, 3))],
        "collect_time string, collect_ip string, eqpt_ip string, collect_expmatch string, message string, day date",
    )
    assert load_by_day(rows, "gbk_days_test", "legacy-gbk", 7) == 2
    assert load_by_day(rows, "gbk_days_test", "legacy-gbk", 7) == 0
    assert spark.table("gbk_days_test").count() == 2


def test_staged_envelope_load(spark, tmp_path):
    rows = spark.createDataFrame([("t", "c", "e", "1", '"m"')],
                                 "collect_time string, collect_ip string, eqpt_ip string, collect_expmatch string, message string")
    assert write_envelope_table(rows, "env_staged_test", "b1", staging=str(tmp_path / "stage")) is True
    assert write_envelope_table(rows, "env_staged_test", "b1", staging=str(tmp_path / "stage")) is False
    assert spark.table("env_staged_test").count() == 1


def test_json_arrays_are_bounded(spark, tmp_path):
    import json

    from sluice.sinks.files import write_json_arrays

    prepare_session(spark)
    df = spark.range(0, 25, numPartitions=2).select(
        F.col("id").cast("string").alias("t"), F.lit(1772409600000).alias("ms"))
    rec = envelope(df, message="t", collect_time="ms")
    out = str(tmp_path / "arr")
    write_json_arrays(rec, out, batch_len=4)
    arrays = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert all(1 <= len(a) <= 4 for a in arrays)
    assert sorted(int(d["message"]) for a in arrays for d in a) == list(range(25))
