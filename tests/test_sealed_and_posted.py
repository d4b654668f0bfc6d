"""Sealed files, multipart forms, search requests and declared column types."""

import base64
import datetime as dt
import hashlib

from sluice.functions import sm2
from sluice.operators.transforms import declared_columns
from sluice.session import prepare_session
from sluice.sources.connectors import key_range_requests
from sluice.sources.http import multipart_form

# The standard's base point; the private key and the random number are made up for the test.
BASE = (0x32C4AE2C1F1981195F9904466A39C9948FE30BBFF2660BE1715A4589334C74C7,
        0xBC3736A2F4F6779C59BDCEE36B692153D0A9877CC62A474002DF32E52139F0A0)
KEY, ONCE = 0x1234567890ABCDEF, 0xFEDCBA987654321


def seal(plain: bytes) -> bytes:
    wide = lambda point: b"".join(c.to_bytes(32, "big") for c in point)
    shared = wide(sm2.multiply(ONCE, sm2.multiply(KEY, BASE)))
    cipher = bytes(a ^ b for a, b in zip(plain, sm2.key_stream(shared, len(plain))))
    check = hashlib.new("sm3", shared[:32] + plain + shared[32:]).digest()
    return b"\x04" + wide(sm2.multiply(ONCE, BASE)) + check + cipher


def test_forms_hold_every_value_whole():
    body = '{"a\\"b": "x\\r\\n--line\\u0000", "n": 5, "e": ""}'
    kind, data = multipart_form(body)
    boundary = kind.split("boundary=")[1].encode()
    parts = (b"\r\n" + data).split(b"\r\n--" + boundary)
    assert [p.split(b"\r\n\r\n", 1)[1] for p in parts[1:-1]] == [b"x\r\n--line\x00", b"5", b""]
    assert b'name="a%22b"' in parts[1] and parts[-1] == b"--\r\n"
    own = hashlib.sha256(b'{"a":"b"}').hexdigest()
    assert own in multipart_form('{"a":"b"}')[0]


def test_key_ranges_cover_every_key_once(spark):
    starts = lambda *a: sorted(r.range_start for r in key_range_requests(spark, "k", *a).collect())
    assert starts(-1, 20, 10) == [-10, 0, 10, 20]
    assert starts(None, None, 10) == []


def test_declared_types_fill_nulls(spark):
    prepare_session(spark)
    declared = {"i": "int(11)", "b": "BOOLEAN", "d": "date", "g": "uniqueidentifier", "f": "real", "s": "geometry", "INCREMENTAL": "int"}
    schema = "i string, b boolean, d date, g binary, f float, s string, INCREMENTAL int"
    rows = [("7", True, dt.date(2026, 1, 2), bytearray(range(16)), 0.5, " x", 1), (None,) * 7]
    typed = spark.createDataFrame(rows, schema).select(*declared_columns(declared))
    full, empty = typed.withColumn("d", typed["d"].cast("string")).collect()
    assert tuple(full) == (7, True, "2026-01-02 00:00:00", "03020100-0504-0706-0809-0A0B0C0D0E0F", 0.5, " x")
    assert tuple(empty) == (0, False, "0001-01-01 00:00:00", "", 0.0, "")
