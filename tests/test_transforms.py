import base64

import pytest
from pyspark.sql import functions as F

from sluice.functions.ids import mssql_uuid
from sluice.operators import filters, transforms
from sluice.operators.envelope import envelope
from sluice.session import prepare_session


@pytest.fixture()
def records(spark):
    prepare_session(spark)
    df = spark.createDataFrame(
        [(1, "error here", "10.0.0.1"), (2, "ok", None), (3, " \t", "10.0.0.3"), (4, None, "10.0.0.4")],
        "id long, text string, ip string",
    )
    return envelope(df, message="text", eqpt_ip="ip")


def test_tag_and_negate(records):
    plain = {r.id: r.collect_expmatch for r in filters.regex_tag(records, "err").collect()}
    neg = {r.id: r.collect_expmatch for r in filters.regex_tag(records, "err", negate=True).collect()}
    assert plain[1] is True and plain[2] is False
    assert neg[1] is False and neg[2] is True
    assert plain[4] is True  # a record without text keeps its flag


def test_discard_keeps_the_right_rows(records):
    kept = {r.id for r in filters.accepted(filters.regex_discard(records, "err")).collect()}
    kept_neg = {r.id for r in filters.accepted(filters.regex_discard(records, "err", negate=True)).collect()}
    assert 2 in kept and 1 not in kept
    assert kept_neg == {1}


def test_first_rule_wins(records):
    r = filters.drop_blank(records, "message", "blank")
    r = filters.regex_discard(r, "^ ", reason="discarded")
    reasons = {x.id: x._error for x in r.collect()}
    assert reasons[3] == "blank" and reasons[4] == "blank" and reasons[2] is None


def test_labels_split_on_dots_and_spaces(spark):
    df = transforms.label(spark.range(2), "a.b  c", "v")
    assert df.columns == ["id", "a", "b", "c"]
    assert {r.a for r in df.collect()} == {"v"}
    assert transforms.label_names(" .x..y ") == ["x", "y"]


def test_mask_decrypts_back(spark):
    prepare_session(spark)
    key = "k3y-for-masking!"  # a made-up key for the test
    df = spark.createDataFrame([({"phone": "123", "card": None, "x": "1"},)], "m map<string,string>")
    masked = transforms.mask_fields(df, ["phone", "card", "absent"], key, "m").first().m
    assert masked["x"] == "1" and masked["card"] is None and "absent" not in masked
    back = spark.createDataFrame([(masked["phone"],)], "c string").select(
        F.aes_decrypt(F.unbase64("c"), F.lit(key), F.lit("CBC"), F.lit("PKCS")).cast("string")
    ).first()[0]
    assert back == "123"
    assert "\n" not in masked["phone"]


def test_mask_configuration_errors(spark):
    df = spark.createDataFrame([({"a": "1"},)], "m map<string,string>")
    with pytest.raises(ValueError):
        # A made-up 15-byte key, too short for AES.
        transforms.mask_fields(df, ["a"], "fifteen-bytes!!", "m")
    with pytest.raises(ValueError):
        transforms.mask_fields(df, [], "k3y-for-masking!", "m")


def test_coercion_defaults_and_failures(spark):
    df = spark.createDataFrame([({"n": None, "f": "1.5", "b": "12345678", "s": None},)], "m map<string,string>")
    cols = transforms.coerce_columns(F.col("m"), "n l, f l, b long, s s, missing f")
    r = df.select(*cols).first()
    assert (r.n, r.f, r.b, r.s, r.missing) == (0, None, 12345678, "", 0.0)
    with pytest.raises(ValueError):
        transforms.parse_coerce_schema("x decimal")


def test_mssql_uuid_byte_order(spark):
    raw = bytes(range(16))
    df = spark.createDataFrame([(bytearray(raw),), (None,)], "v binary")
    got = [r[0] for r in df.select(mssql_uuid("v")).collect()]
    assert got == ["03020100-0504-0706-0809-0A0B0C0D0E0F", ""]


def test_mask_covers_structs_and_refuses_text(spark):
    prepare_session(spark)
    key = "k3y-for-masking!"  # a made-up key for the test
    df = spark.createDataFrame([(("555-0100", "x"),)], "m struct<phone:string,other:string>")
    r = transforms.mask_fields(df, ["phone"], key, "m").first().m
    assert r.other == "x" and r.phone != "555-0100"
    with pytest.raises(TypeError):
        transforms.mask_fields(spark.createDataFrame([("t",)], "m string"), ["phone"], key, "m")


def test_charset_names_ignore_case(spark):
    from sluice.functions.text import decode_gbk

    prepare_session(spark)
    df = spark.createDataFrame([(bytearray(b"\xce\xe4\xba\xba"),)], "v binary")
    assert df.select(decode_gbk("v", "gbk")).first()[0] == "武汉"


def test_label_overwrites_an_existing_column(spark):
    df = spark.createDataFrame([("old",)], "site string")
    assert transforms.label(df, "site", "new").first().site == "new"


def test_run_totals_skip_untyped_sinks(spark):
    from sluice.operators.stats import run_totals

    df = spark.createDataFrame(
        [(1, "n2", "j", 5, [("file", 3), (None, 9), ("kafka", None)]), (2, "n1", "j", None, [])],
        "report_id long, node string, job string, read_count long, sinks array<struct<sink_type:string,sent:long>>",
    )
    r = run_totals(df).first()
    assert (r.job, r.read_total, r.sent, r.nodes) == ("j", 5, {"file": 3, "kafka": 0}, ["n1", "n2"])
