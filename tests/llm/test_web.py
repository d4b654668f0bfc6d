"""Personal data, URLs and revisits by their rules. All addresses and numbers are made up for the tests."""

import random
import re
from datetime import datetime, timedelta

from sluice.llm import identifiers, revisits, shared, urls


def plain_spans(text):
    """The formats as plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and identifiers.luhn(digits(m))]
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_formats_on_random_text():
    rng = random.Random(3)
    for alphabet in ("a@.b-_ ", "0123 .-", "+12() .-", "19.25 5@a+"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
            assert identifiers.known_spans(text) == plain_spans(text), text
    assert len(identifiers.known_spans("a" * 300_000 + "@b " + "1" * 300_000)) == 0


def test_contexts_reveal_numbers_of_other_formats(spark):
    shared.prepare(spark)
    texts = [f"Please call the office at +1 (555) 010-{1000 + i} today" for i in range(30)]
    texts += ["Please call the office at (555) 010-7777 today", "order 12345678 was sent", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in identifiers.find_identifiers(docs).collect()}
    assert [texts[30][s["start"] : s["end"]] for s in rows[30]["spans"]] == ["(555) 010-7777"] and not rows[30]["known"]
    assert all(rows[i]["spans"] == rows[i]["known"] for i in range(34) if i != 30)
    assert identifiers.find_identifiers(docs.limit(0)).count() == 0


def test_contexts_reveal_as_many_numbers_as_are_known(spark):
    shared.prepare(spark)
    texts = [f"Please call the office at {form}-{1000 + i} today" for form in ("+1 (555) 010", "(555) 020") for i in range(30)]
    # Known values of several kinds: their context gives nothing away.
    texts += [f"the value was {v} here" for i in range(9) for v in (f"+1 555 030-{1000 + i}", f"10.0.0.{i}", f"555040{1000 + i}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in identifiers.find_identifiers(docs).collect()}
    assert all([texts[i][s["start"] : s["end"]] for s in rows[i]["spans"]] == [texts[i][26:-6]] for i in range(60))
    assert all(rows[i]["spans"] == rows[i]["known"] for i in range(60, len(texts)))


def test_contexts_reveal_addresses_of_other_forms(spark):
    shared.prepare(spark)
    unseen = ["jane@localhost", "jane2024@localhost", "jane at example dot com", "jane [at] example.com", "jane @ localhost"]
    texts = [f"Please write to {form} today" for form in unseen]
    texts += ["Please write to me today", "log in as root@db1 first"] + [f"Please write to user{i}@example.com today" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in identifiers.find_identifiers(docs).collect()}
    marked = [[texts[i][s["start"] : s["end"]] for s in rows[i]["spans"] if s["kind"] == 0] for i in range(7)]
    assert marked == [[form] for form in unseen] + [[], []]


def test_rules_and_templates(spark):
    shared.prepare(spark)
    made = [
        ("http://A.Example.ORG/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12?x", "example.org/en/1", "block"),
        ("https://example.org/en/22#x", "org/", "allow"),
        ("https://notexample.com/fr/", "com/fr/", "allow"),
        ("https://example.org", None, "allow"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
    ]
    many = [(f"http://bad.com/de/{i}", "com/de/", "block") for i in range(60)] + [("http://bad.com/xx/1", None, "allow")]
    pages = spark.createDataFrame([(i, m[0], "x") for i, m in enumerate(made + many)], "page_id long, url string, host string")
    for row in urls.judge_urls(pages).collect():
        assert (row["rule"], row["verdict"]) == (made + many)[row["page_id"]][1:], row
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_labels_of_a_rare_section_do_not_block_others(spark):
    shared.prepare(spark)
    sizes = {"fr": 2000, "de": 25, "it": 25, "pl": 25, "xx": 2}
    made = [(f"http://large.com/{section}/{i}", section) for section, n in sizes.items() for i in range(n)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(made)], "page_id long, url string")
    for row in urls.judge_urls(pages).collect():
        assert row["verdict"] == ("block" if made[row["page_id"]][1] == "de" else "allow"), row


def test_sections_without_labels_are_allowed(spark):
    shared.prepare(spark)
    made = [f"http://a.com/{part}/{i}" for part in ("de", "it") for i in range(40)] + ["http://a.com/", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    found = {made[r["page_id"]]: r["verdict"] for r in urls.judge_urls(pages).collect()}
    assert found == {url: "block" if "/de/" in url else "allow" for url in made}


def slow_shares(pages, rules):
    """Blocked share of every path by a tree of plain dictionaries; paths are (host, segments, verdict or None)."""
    counts = {}
    for host, parts, _ in pages:
        for depth, part in enumerate(parts):
            counts[host, depth, part] = counts.get((host, depth, part), 0) + 1
    named = [(h, tuple(p if counts[h, d, p] >= urls.LEAST_PAGES else "*" for d, p in enumerate(parts)), v) for h, parts, v in pages]
    nodes = {}
    for host, template, verdict in named:
        for depth in range(len(template) + 1):
            node = nodes.setdefault((host, template[:depth]), [0, 0])
            node[0] += verdict is not None
            node[1] += verdict == "block"
    labels = [v for *_, v in named if v]
    overall = min(labels.count("block") / len(labels), 0.5) if labels else 0.0
    found = []
    for host, template, _ in named:
        share = overall
        for depth in range(len(template) + 1):
            n, blocked = nodes[host, template[:depth]]
            if n and abs(blocked / n - share) > 2 * (max(share * (1 - share), 0.01) / n) ** 0.5:
                share = (blocked + urls.PARENT_PAGES * share) / (n + urls.PARENT_PAGES)
        found.append(share if nodes[host, template[:1]][0] and template[0] != "*" else None)
    return found


def test_templates_match_a_plain_tree(spark):
    shared.prepare(spark)
    rng = random.Random(4)
    rules = [("block", "a.net", "/x/bad"), ("block", "b.net", "/y/"), ("allow", "a.net", "/y/z"), ("block", "b.net", "/x/" + "d/" * 8 + "bad")]
    word = lambda: rng.choice(["x", "y", "z", "bad", "bad", "7", f"rare{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}"])
    paths = [(rng.choice(["a.net", "b.net", "c.net"]), "/".join(word() for _ in range(rng.randint(1, 4)))) for _ in range(1500)]
    paths += [("b.net", "x/" + "d/" * 8 + end) for end in ("bad/1", "good/1") for _ in range(20)]
    verdicts = [next((v for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2])) if h == host and f"/{path}".startswith(p)), None) for host, path in paths]
    want = slow_shares([(h, re.sub("[0-9]+", "#", p).split("/"), v) for (h, p), v in zip(paths, verdicts, strict=True)], rules)
    pages = spark.createDataFrame([(i, f"http://{h}/{p}") for i, (h, p) in enumerate(paths)], "page_id long, url string")
    rows = {r["page_id"]: r for r in urls.judge_urls(pages, rules).collect()}
    for i, share in enumerate(want):
        assert rows[i]["verdict"] == (verdicts[i] or ("block" if share is not None and share >= urls.BLOCKED_FROM else "allow")), paths[i]
        assert share is None and rows[i]["blocked_share"] is None or abs(rows[i]["blocked_share"] - share) < 1e-9
    assert {r["verdict"] for r in rows.values() if r["rule"] is None} == {"allow", "block"}


def test_revisits_take_the_latest_earlier_response(spark):
    shared.prepare(spark)
    start = datetime(2026, 3, 2)
    at = lambda hours: start + timedelta(hours=hours)
    rows = [(i, "http://Hot.example/", at(i), "revisit" if i % 50 else "response", f'"{i // 50}"', {"Date": str(i), "Content-Type": "x"}) for i in range(1000)]
    rows += [
        (2000, "https://a.example", at(5), "response", 'W/"t"', {"Content-Type": "html", "ETag": "t"}),
        (2001, "http://A.example:80/#top", at(5), "revisit", '"t"', None),
        (2002, "http://A.example:80/#top", at(6), "revisit", '"t"', {"content-type": "no", "etag": "new"}),
        (2003, "http://a.example/", at(7), "revisit", '"other"', None),
        (2004, None, at(7), "revisit", None, None),
        (2005, "http://a.example/", None, "revisit", None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, kind string, etag string, headers map<string,string>"
    captures = spark.createDataFrame(rows, schema).selectExpr("*", "cast(null as string) last_modified", "'d' digest")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(captures).collect()}
    assert all(found[i]["response_id"] == i - i % 50 and found[i]["headers"]["date"] == str(i) for i in range(1000) if i % 50)
    assert [found[i]["outcome"] for i in range(2001, 2006)] == ["missing", "resolved", "changed", "missing", "missing"]
    assert found[2002]["headers"] == {"content-type": "html", "etag": "new"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
