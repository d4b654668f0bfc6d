import os
import struct
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import flow_rules as ref
from sluice.plans import flows


def _datagrams(data_dir):
    t = pq.read_table(os.path.join(data_dir, "datagrams.parquet")).to_pydict()
    return [(e, s, bytes(p)) for e, s, p in zip(t["exporter"], t["seq"], t["payload"])]


def _elements(data_dir):
    t = pq.read_table(os.path.join(data_dir, "flow_elements.parquet")).to_pydict()
    out = {}
    for e, f, n, ty in zip(t["enterprise_id"], t["field_id"], t["name"], t["type"]):
        out.setdefault((e, f), set()).add((n, ty))
    return out


def test_fixed_flows_match_rules(spark, sf_small):
    got = sorted(tuple(r) for r in flows.netflow_fixed_to_elastic(spark, sf_small).collect())
    want = sorted(ref.fixed_flows(_datagrams(sf_small)))
    assert len(got) == len(want) and got == want


def test_templates_match_rules(spark, sf_small):
    got = sorted(tuple(r) for r in flows.flow_templates(spark, sf_small).collect())
    want, _ = ref.template_flows(_datagrams(sf_small))
    assert got == sorted(want)


def test_v9_and_ipfix_fields_match_rules(spark, sf_small):
    elements = _elements(sf_small)
    _, want_rows = ref.template_flows(_datagrams(sf_small))
    want = {}
    for exporter, seq, v, si, ri, fi, ent, fid, raw in want_rows:
        entries = elements.get((ent, fid))
        typ = sorted(entries)[0][1] if entries else None
        want[(exporter, seq, si, ri, fi)] = (v, ent, fid, raw, typ, ref.value_text(raw, typ))
    v9 = flows.netflow_v9_to_elastic(spark, sf_small).collect()
    ipfix = flows.ipfix_to_elastic(spark, sf_small).collect()
    got = {}
    for r in v9:
        got[(r.exporter, r.seq, r.set_index, r.record_index, r.field_index)] = (
            9, 0, r.field_id, bytes(r.raw), r.type, r.value)
    for r in ipfix:
        got[(r.exporter, r.seq, r.set_index, r.record_index, r.field_index)] = (
            10, r.enterprise_id, r.field_id, bytes(r.raw), r.type, r.value)
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


def test_rejects_count_every_bad_datagram(spark, sf_small):
    got = {(r.exporter, r.reason): r.datagrams for r in flows.flow_datagram_rejects(spark, sf_small).collect()}
    assert got == dict(ref.reject_counts(_datagrams(sf_small)))


def test_flow_labels_examples(spark):
    from sluice.functions.flowtext import protocol_name, tcp_flags_text

    df = spark.createDataFrame([(0x12, 6), (0xFF, 17), (0, 99)], "f int, p int")
    got = [tuple(r) for r in df.select(tcp_flags_text("f"), protocol_name("p")).collect()]
    assert got == [("[.S..A...]", "tcp"), ("[FSRPAUEC]", "udp"), ("[........]", "")]


def test_one_document_per_data_record(spark, sf_small):
    import json

    from sluice.operators.flows import record_documents

    fields = flows.decoded_fields(spark, sf_small)
    docs = record_documents(fields)
    n_records = fields.select("exporter", "seq", "set_index", "record_index").distinct().count()
    assert docs.count() == n_records
    assert all(isinstance(json.loads(r.document), dict) for r in docs.limit(20).collect())


def test_odd_tables_decode_like_the_rules(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in flows.netflow_fixed_to_elastic(spark, odd).collect())
    assert got == sorted(ref.fixed_flows(_datagrams(odd)))
    templates = sorted(tuple(r) for r in flows.flow_templates(spark, odd).collect())
    assert templates == sorted(ref.template_flows(_datagrams(odd))[0])
    rejects = {(r.exporter, r.reason): r.datagrams for r in flows.flow_datagram_rejects(spark, odd).collect()}
    assert rejects == dict(ref.reject_counts(_datagrams(odd)))


def test_common_columns_equal_the_first_fitting_field(spark, data_root):
    import ipaddress
    from collections import Counter, defaultdict

    from sluice.plans import flows as jobs

    ids = {8: ("src_addr", 4), 27: ("src_addr", 16), 12: ("dst_addr", 4), 28: ("dst_addr", 16), 7: ("src_port", 2),
           11: ("dst_port", 2), 4: ("protocol", 1), 2: ("packets", 8), 1: ("bytes", 8)}
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        want = defaultdict(dict)
        for r in sorted(jobs.decoded_fields(spark, data_dir).collect(), key=lambda r: r.field_index):
            row, raw = want[r.exporter, r.seq, r.set_index, r.record_index], bytes(r.raw)
            name, most = ids.get(r.field_id, (None, 0)) if r.enterprise_id == 0 else (None, 0)
            if name and name not in row:
                if name.endswith("addr"):
                    if len(raw) == most:
                        row[name] = str(ipaddress.ip_address(raw))
                elif 1 <= len(raw) <= most:
                    row[name] = int.from_bytes(raw, "big")
        fixed = {(r.exporter, r.seq, 0, r.flow_index): r for r in jobs.netflow_fixed_to_elastic(spark, data_dir).collect()}
        rows = jobs.flows_all_versions_to_table(spark, data_dir).collect()
        assert len(rows) == len(want) + len(fixed)
        for r in rows:
            key = (r.exporter, r.seq, r.set_index, r.record_index)
            source = want[key] if r.version >= 9 else fixed[key].asDict()
            assert all(r[name] == source.get(name) for name, _ in ids.values()), (key, r, source)

        days = {(r.exporter, r.seq): r.received_at.date() for r in jobs.datagrams(spark, data_dir).collect()}
        sums = defaultdict(Counter)
        for r in rows:
            if r.src_addr is not None:
                sums[days[r.exporter, r.seq], r.exporter][r.src_addr] += int(r.bytes or 0)
        top = {(d, e, i): pair for (d, e), c in sums.items() for i, pair in enumerate(sorted(c.items(), key=lambda p: (-p[1], p[0]))[:10], 1)}
        assert {(r.day, r.exporter, r.rank): (r.src_addr, int(r.bytes)) for r in jobs.top_talkers_daily(spark, data_dir).collect()} == top


def _set(set_id, body):
    return struct.pack(">HH", set_id, 4 + len(body)) + body


@pytest.fixture(scope="module")
def late_datagrams(tmp_path_factory):
    """Two exporters, made up for the test, whose sequence numbers need more than 40 bits."""
    layout = struct.pack(">HHHHHH", 256, 2, 8, 4, 1, 4)
    data = [_set(256, bytes([10, 0, 0, i]) + struct.pack(">I", 100 * i)) for i in (1, 2)]
    v9 = lambda sets: struct.pack(">HHIIII", 9, 1, 0, 0, 0, 7) + sets
    ipfix = lambda sets: struct.pack(">HHIII", 10, 16 + len(sets), 0, 0, 7) + sets
    rows = [
        (exporter, (1 << 41) + i, datetime(2026, 3, 2), header((_set(kind, layout) if i == 0 else b"") + data[i]))
        for exporter, header, kind in (("10.9.9.9:2055", v9, 0), ("10.9.9.10:4739", ipfix, 2)) for i in (0, 1)
    ]
    folder = tmp_path_factory.mktemp("late")
    names = ["exporter", "seq", "received_at", "payload"]
    pq.write_table(pa.table(dict(zip(names, zip(*rows)))), folder / "datagrams.parquet")
    elements = {"enterprise_id": [0, 0], "field_id": pa.array([8, 1], pa.int32()), "name": ["source", "octets"], "type": ["ipv4Address", "unsigned32"]}
    pq.write_table(pa.table(elements), folder / "flow_elements.parquet")
    return str(folder)


@pytest.mark.parametrize("query, column, values", [
    (flows.flow_field_values, "value", 2 * ["10.0.0.1", "10.0.0.2", "100", "200"]),
    (flows.ipfix_to_elastic, "value", ["10.0.0.1", "10.0.0.2", "100", "200"]),
    (flows.flows_all_versions_to_table, "bytes", 2 * ["100", "200"]),
    (flows.netflow_v9_to_elastic, "value", ["10.0.0.1", "10.0.0.2", "100", "200"]),
    (flows.top_talkers_daily, "src_addr", 2 * ["10.0.0.1", "10.0.0.2"]),
])
def test_templates_are_found_at_any_sequence_number(spark, late_datagrams, query, column, values):
    assert sorted(str(r[column]) for r in query(spark, late_datagrams).collect()) == sorted(values)
