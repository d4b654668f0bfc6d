"""A plain-Python decoder of flow datagrams, written from the format rules.

It walks each exporter's datagrams in capture order with a dictionary of
templates, so it states the expected output independently of the Spark plan.
"""

from __future__ import annotations

import ipaddress
import struct

import numpy as np

FIXED = {1: (16, 48), 5: (24, 48), 6: (24, 52), 7: (24, 52)}


def fixed_flows(rows):
    out = []
    for exporter, seq, p in rows:
        if len(p) < 4:
            continue
        v, count = struct.unpack_from(">HH", p, 0)
        if v not in FIXED:
            continue
        h, r = FIXED[v]
        if not 1 <= count <= 32 or len(p) < h + count * r:
            continue
        secs = struct.unpack_from(">I", p, 8)[0]
        for i in range(count):
            b = h + i * r
            u = lambda off, n: int.from_bytes(p[b + off: b + off + n], "big")
            ip = lambda off: ".".join(str(x) for x in p[b + off: b + off + 4])
            if v == 1:
                flags, proto, tos = p[b + 40], p[b + 38], p[b + 39]
            else:
                flags, proto, tos = p[b + 37], p[b + 38], p[b + 39]
            as_fields = (u(40, 2), u(42, 2), p[b + 44], p[b + 45]) if v == 5 else (None,) * 4
            out.append((exporter, seq, v, i, secs, ip(0), ip(4), ip(8), u(12, 2), u(14, 2), u(16, 4), u(20, 4),
                        u(24, 4), u(28, 4), u(32, 2), u(34, 2), flags, proto, tos) + as_fields)
    return out


def _sets(p):
    v = struct.unpack_from(">H", p, 0)[0]
    hdr, dom_at = (20, 16) if v == 9 else (16, 12)
    if len(p) < hdr:
        return v, None, []
    dom = struct.unpack_from(">I", p, dom_at)[0]
    pos, sets = hdr, []
    while pos + 4 <= len(p):
        sid, ln = struct.unpack_from(">HH", p, pos)
        if ln < 4 or pos + ln > len(p):
            break
        sets.append((sid, p[pos + 4: pos + ln]))
        pos += ln
    return v, dom, sets


def _templates(v, body):
    out, pos = [], 0
    while pos + 4 <= len(body):
        tid, cnt = struct.unpack_from(">HH", body, pos)
        pos += 4
        fields = []
        for _ in range(cnt):
            if pos + 4 > len(body):
                return out
            fid, ln = struct.unpack_from(">HH", body, pos)
            pos += 4
            ent = 0
            if v == 10 and fid & 0x8000:
                if pos + 4 > len(body):
                    return out
                ent = struct.unpack_from(">I", body, pos)[0]
                fid &= 0x7FFF
                pos += 4
            fields.append((ent, fid, ln))
        if cnt:
            out.append((tid, fields))
    return out


def _records(body, layout):
    lengths = [ln for _, _, ln in layout]
    recs = []
    if 0xFFFF not in lengths:
        size = sum(lengths)
        for r in range(len(body) // size if size else 0):
            s, fs = r * size, []
            for n in lengths:
                fs.append(body[s: s + n])
                s += n
            recs.append(fs)
        return recs
    pos = 0
    while pos < len(body):
        p, fs = pos, []
        for n in lengths:
            if n == 0xFFFF:
                if p >= len(body):
                    return recs
                n = body[p]
                p += 1
                if n == 255:
                    if p + 2 > len(body):
                        return recs
                    n = struct.unpack_from(">H", body, p)[0]
                    p += 2
            if p + n > len(body):
                return recs
            fs.append(body[p: p + n])
            p += n
        if p == pos:
            return recs
        recs.append(fs)
        pos = p
    return recs


def template_flows(rows):
    """(template rows, field rows) of all v9 and IPFIX datagrams, in capture order."""
    state, trows, frows = {}, [], []
    for exporter, seq, p in sorted(rows, key=lambda r: (r[0], r[1])):
        if len(p) < 4 or struct.unpack_from(">H", p, 0)[0] not in (9, 10):
            continue
        v, dom, sets = _sets(p)
        if v == 10 and any(sid in (0, 1) for sid, _ in sets):
            continue
        for si, (sid, body) in enumerate(sets):
            if sid == (0 if v == 9 else 2):
                for tid, fields in _templates(v, body):
                    state[(exporter, v, dom, tid)] = fields
                    for fi, (ent, fid, ln) in enumerate(fields):
                        trows.append((exporter, seq, v, dom, tid, fi, ent, fid, ln))
            elif sid >= 256 and (exporter, v, dom, sid) in state:
                layout = state[(exporter, v, dom, sid)]
                for ri, fs in enumerate(_records(body, layout)):
                    for fi, raw in enumerate(fs):
                        frows.append((exporter, seq, v, si, ri, fi, layout[fi][0], layout[fi][1], raw))
    return trows, frows


INT = {"unsigned8": 1, "unsigned16": 2, "unsigned32": 4, "unsigned64": 8,
       "signed8": 1, "signed16": 2, "signed32": 4, "signed64": 8}


def value_text(raw: bytes, typ):
    n = len(raw)
    h = raw.hex()
    if typ is None:
        return h
    if typ in INT and 1 <= n <= INT[typ]:
        return str(int.from_bytes(raw, "big", signed=typ.startswith("signed")))
    if typ == "float32" and n == 4:
        return str(np.frombuffer(raw, dtype=">f4").astype(np.float32)[0])
    if typ == "float64" and n == 8:
        return repr(struct.unpack(">d", raw)[0])
    if typ == "boolean" and n == 1 and raw[0] in (1, 2):
        return "true" if raw[0] == 1 else "false"
    if typ == "macAddress" and n == 6:
        return ":".join(f"{x:02x}" for x in raw)
    if typ == "ipv4Address" and n == 4:
        return ".".join(str(x) for x in raw)
    if typ == "ipv6Address" and n == 16:
        return ipaddress.IPv6Address(raw).compressed
    if typ == "string":
        return raw.decode("utf-8", "replace")
    if typ == "octetArray":
        return h
    if typ == "dateTimeSeconds" and n == 4:
        return str(int.from_bytes(raw, "big") * 1_000_000)
    if typ == "dateTimeMilliseconds" and n == 8:
        return str(int.from_bytes(raw, "big") * 1000)
    if typ in ("dateTimeMicroseconds", "dateTimeNanoseconds") and n == 8:
        secs, frac = struct.unpack(">II", raw)
        return str((secs - 2208988800) * 1_000_000 + (frac * 1_000_000) // (1 << 32))
    return h


def reject_counts(rows):
    """(exporter, reason) -> datagrams, by the first rule that applies."""
    from collections import Counter

    out = Counter()
    for exporter, _, p in rows:
        reason = None
        if len(p) < 4:
            reason = "short"
        else:
            v, count = struct.unpack_from(">HH", p, 0)
            if v not in (1, 5, 6, 7, 9, 10):
                reason = "version"
            elif v in FIXED:
                h, r = FIXED[v]
                if not 1 <= count <= 32:
                    reason = "count"
                elif len(p) < h + count * r:
                    reason = "truncated"
            elif v == 10:
                _, _, sets = _sets(p)
                if any(sid in (0, 1) for sid, _ in sets):
                    reason = "set_id"
        if reason:
            out[(exporter, reason)] += 1
    return out
