"""Log-line jobs against a plain-Python reading of the same rules, row by row."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sluice.plans import logs

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def lines(sf_small):
    return pq.read_table(os.path.join(sf_small, "log_lines.parquet")).to_pylist()


def _line(v):
    v = bytes(v)
    return v[:-2] if v.endswith(b"\r\n") else v[:-1] if v.endswith(b"\n") else v


def _msg(v):
    return _line(v).decode("utf-8", "replace")


def _blank(text):
    return not re.search(r"[^\s\u0085   -     　]", text)


def _reason(r):
    m = _msg(r["value"])
    if _blank(m):
        return "blank"
    if len(_line(r["value"])) > 2097152:
        return "oversize"
    if 'level":"debug' in m:
        return "discarded"
    return None


def _hour(ts):
    return ts.strftime("%Y%m%d%H")


def test_split_rejects(spark, sf_small, lines):
    got = {r.line_id: (r.accepted, r.reason) for r in logs.split_rejects(spark, sf_small).collect()}
    want = {r["line_id"]: (_reason(r) is None, _reason(r)) for r in lines}
    assert got == want


def test_hourly_out(spark, sf_small, lines):
    want = Counter((r["job"], _hour(r["collected_at"])) for r in lines if _reason(r) is None)
    got = {}
    for r in logs.hourly_out(spark, sf_small).collect():
        got.setdefault((r.job, r.hour), set()).add((r.sink_type, r.records_out))
    assert set(got) == set(want)
    assert all(got[k] == {("file", want[k]), ("kafka", want[k])} for k in want)


def test_regex_tag(spark, sf_small, lines):
    got = {r.line_id: (r.flag, r.flag_negated) for r in logs.regex_tag(spark, sf_small).collect()}
    want = {r["line_id"]: ("error" in _msg(r["value"]), "error" not in _msg(r["value"])) for r in lines}
    assert got == want


def test_folder_json_lines(spark, sf_small, lines):
    name = re.compile(r"\.(log|txt)$")
    want = {}
    for r in lines:
        if not name.search(r["source_path"].rsplit("/", 1)[-1]):
            continue
        m = _msg(r["value"])
        if _blank(m) or len(m.encode("utf-8")) > 2097152:
            continue
        ms = (r["collected_at"] - EPOCH) // dt.timedelta(milliseconds=1)
        doc = {"message": m, "collect_time": ms, "collect_ip": r["collector_ip"], "eqpt_ip": r["eqpt_ip"],
               "collect_expmatch": True}
        want[r["line_id"]] = doc
    got = {r.line_id: (json.loads(r.wire_json), r.collect_time) for r in logs.folder_lines_to_json_files(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, (doc, ms) in got.items():
        assert ms == want[k]["collect_time"]
        assert doc == {a: b for a, b in want[k].items() if b is not None}


def test_delimited_rows(spark, sf_small, lines):
    got = {r.line_id: r.row_text for r in logs.to_delimited_hive(spark, sf_small).collect()}
    for r in lines:
        if r["job"] != "web-access":
            continue
        fields = [r["collected_at"].strftime("%Y-%m-%d %H:%M:%S"), r["collector_ip"] or "", r["eqpt_ip"] or "", "1",
                  json.dumps(_msg(r["value"]), ensure_ascii=False)]
        assert json.loads(got[r["line_id"]].split("|", 4)[4]) == _msg(r["value"])
        assert got[r["line_id"]].split("|")[:4] == fields[:4]


def test_gbk_rows(spark, sf_small, lines):
    got = {r.line_id: r.row_text for r in logs.gbk_files_to_doris(spark, sf_small).collect()}
    want = {}
    for r in lines:
        if r["job"] != "legacy-gbk":
            continue
        b = _line(r["value"])
        try:
            m = b.decode("gbk")
        except UnicodeDecodeError:
            m = b.decode("utf-8", "replace")
        if _blank(m) or any(c in m for c in "|\r\n"):
            continue
        want[r["line_id"]] = "|".join([r["collected_at"].strftime("%Y-%m-%d %H:%M:%S"), r["collector_ip"] or "",
                                       r["eqpt_ip"] or "", "1", m])
    assert got == want


def _unescape(s):
    out, i = [], 0
    units = []

    def flush():
        if units:
            out.append(b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace"))
            units.clear()

    while i < len(s):
        if s.startswith("\\u", i) and re.fullmatch(r"[0-9A-Fa-f]{4}", s[i + 2:i + 6] or ""):
            units.append(int(s[i + 2:i + 6], 16))
            i += 6
            continue
        flush()
        out.append(s[i])
        i += 1
    flush()
    return "".join(out).replace("&lt;", "<").replace("&gt;", ">")


def test_unescape(spark, sf_small, lines):
    got = {r.line_id: r.text for r in logs.unescape_unicode(spark, sf_small).collect()}
    want = {r["line_id"]: _unescape(_msg(r["value"])) for r in lines if r["job"] == "app-json"}
    assert got == want


def test_rules_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(odd, "log_lines.parquet")).to_pylist()
    got = {r.line_id: (r.accepted, r.reason) for r in logs.split_rejects(spark, odd).collect()}
    assert got == {r["line_id"]: (_reason(r) is None, _reason(r)) for r in rows}
    flags = {r.line_id: r.flag for r in logs.regex_tag(spark, odd).collect()}
    assert flags == {r["line_id"]: "error" in _msg(r["value"]) for r in rows}
    texts = {r.line_id: r.text for r in logs.unescape_unicode(spark, odd).collect()}
    assert texts == {r["line_id"]: _unescape(_msg(r["value"])) for r in rows if r["job"] == "app-json"}
