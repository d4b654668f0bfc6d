from sluice.functions import text as T
from sluice.session import prepare_session


def _one(spark, col, rows, schema="v binary"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(col).collect()]


def test_terminators_are_stripped_once(spark):
    rows = [bytearray(b"a\r\n"), bytearray(b"b\n"), bytearray(b"c"), bytearray(b"\n\n"), bytearray(b"")]
    got = _one(spark, T.strip_terminator("v"), rows)
    assert [bytes(x) for x in got] == [b"a", b"b", b"c", b"\n", b""]
    assert _one(spark, T.line_bytes("v"), rows) == [1, 1, 1, 1, 0]


def test_invalid_utf8_becomes_replacement(spark):
    # The first line is deliberately corrupted for the test (0xff is never UTF-8).
    got = _one(spark, T.line_message("v"), [bytearray(b"ab\xffc\n"), bytearray(b"ok\xc3\xa9")])
    assert got == ["ab�c", "oké"]


def test_blank_covers_unicode_white_space(spark):
    rows = ["", " \t\r\n", "　 ", "x", None]
    assert _one(spark, T.is_blank("v"), rows, "v string") == [True, True, True, False, True]


def test_gbk_decodes_and_falls_back_to_utf8(spark):
    prepare_session(spark)
    # 武汉想 in GBK, and a line deliberately corrupted for the test with a byte
    # sequence that is not GBK.
    rows = [bytearray(b"\xce\xe4\xba\xba\xcf\xeb"), bytearray(b"ok \xff"), bytearray("é".encode())]
    got = _one(spark, T.decode_gbk("v"), rows)
    assert got[0] == "武汉想"
    assert got[1] == "ok �"


def test_unescape_examples(spark):
    prepare_session(spark)
    rows = ["id=\\u0041&lt;", "a\\uD83D\\uDE00b", "lone\\uD83Dx", "\\u004", "x\\u00411", "&amp; &gt;", None]
    got = _one(spark, T.unescape_unicode("v"), rows, "v string")
    assert got == ["id=A<", "a\U0001F600b", "lone�x", "\\u004", "xA1", "&amp; >", None]
    assert all("\x00" not in g for g in got if g)
