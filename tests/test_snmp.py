"""SNMP jobs against a plain-Python reading of the same rules."""

import ipaddress
import os
from decimal import Decimal

import pyarrow.parquet as pq

from sluice.plans import snmp


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _convert(conv, num, raw):
    text = raw.decode("utf-8", "replace") if raw is not None else None
    if not conv:
        return str(num) if num is not None else text
    if conv == "int":
        try:
            n = Decimal(num) if num is not None else Decimal(text.strip())
        except Exception:
            return "0"
        return str(int(n))
    if conv.startswith("float"):
        d = int(conv[6:-1]) if "(" in conv else 0
        try:
            n = Decimal(num) if num is not None else Decimal(text.strip())
        except Exception:
            n = Decimal(0)
        v = n.scaleb(-d).normalize()
        s = format(v, "f")
        return s if "." in s else s + ".0"
    if conv == "hwaddr":
        return ":".join(f"{b:02x}" for b in raw) if raw is not None else None
    if conv == "ipaddr":
        if raw is None or len(raw) not in (4, 16):
            return None
        return str(ipaddress.ip_address(raw)) if len(raw) == 4 else ipaddress.IPv6Address(raw).compressed
    return None


def expected_rows(data_dir, inherit=("sysName",)):
    fields = _table(data_dir, "snmp_fields")
    seen, rows = set(), {}
    for v in _table(data_dir, "varbinds"):
        key = (v["agent"], v["oid"], v["polled_at"])
        if key in seen:
            continue
        seen.add(key)
        if v["num"] is None and v["bytes"] is None:
            continue
        best = None
        for f in fields:
            if f["snmp_table"] == "":
                ok = v["oid"] == f["field_oid"]
            else:
                ok = v["oid"].startswith(f["field_oid"] + ".")
            if ok and (best is None or len(f["field_oid"]) > len(best["field_oid"])):
                best = f
        if best is None:
            continue
        index = "" if best["snmp_table"] == "" else v["oid"][len(best["field_oid"]) + 1:]
        sfx = best["field_oid_index_suffix"]
        if sfx and index.endswith(sfx):
            index = index[: -len(sfx)]
        value = _convert(best["field_conversion"], v["num"], v["bytes"])
        if not value:
            continue
        row = rows.setdefault((v["agent"], v["polled_at"], best["snmp_table"], index), ({}, {}))
        row[0 if best["field_is_tag"] else 1][best["field_name"]] = value
    out = {}
    for (agent, polled, table, index), (tags, flds) in rows.items():
        t = dict(tags)
        if table != "":
            scalar = rows.get((agent, polled, "", ""))
            if scalar:
                for name in inherit:
                    if name in scalar[0]:
                        t.setdefault(name, scalar[0][name])
            t["index"] = index
        out[(agent, polled, table, index)] = (t, flds)
    return out


def test_snmp_table_rows_match_rules(spark, sf_small):
    want = expected_rows(sf_small)
    got = {}
    for r in snmp.snmp_poll_to_table(spark, sf_small).collect():
        got[(r.agent_host, r.timestamp, r.snmp_table, r.oid_index)] = (r.tags, r.fields)
    want = {(a, p.replace(tzinfo=None), t, i): v for (a, p, t, i), v in want.items()}
    got = {(a, p.replace(tzinfo=None) if p.tzinfo else p, t, i): v for (a, p, t, i), v in got.items()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_traps_fold_into_one_map(spark, sf_small):
    traps = {r.trap_id: r for r in snmp.snmp_traps_to_kafka(spark, sf_small).collect()}
    rows = _table(sf_small, "trap_varbinds")
    tagged = {"OctetString", "ObjectIdentifier", "TimeTicks", "Integer"}
    for b in rows:
        t = traps[b["trap_id"]]
        tag = b["type"] if b["type"] in tagged else ("" if b["type"] == "Null" else "UnknownType")
        key = f"oid:{b['oid']}({tag})"
        assert key in t.message
        assert t.source == b["address"].rsplit(":", 1)[0]
        assert t.message["Community"] == b["community"]
    assert len(traps) == len({b["trap_id"] for b in rows})


def test_snmp_rows_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    want = {(a, p.replace(tzinfo=None), t, i): v for (a, p, t, i), v in expected_rows(odd).items()}
    got = {}
    for r in snmp.snmp_poll_to_table(spark, odd).collect():
        got[(r.agent_host, r.timestamp.replace(tzinfo=None), r.snmp_table, r.oid_index)] = (r.tags, r.fields)
    assert got == want
