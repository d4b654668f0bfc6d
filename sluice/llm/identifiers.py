"""Personal data in texts: exact formats, and what stands in the same contexts.

E-mail and network addresses, card and phone numbers are found by their format.
They are the seeds of a bootstrap: the words around them are patterns, each as
trustworthy as the identifiers that stand in it are known to be of one kind.
Other strings with digits, words around an at sign and spelled-out addresses
that stand in trusted patterns become instances themselves, which gives further patterns their trust, round by round. Only
hashes of values leave the tasks that read the texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import prepare, staged
from sluice.session import read_table

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Kinds of candidates: numbers, and what may be an e-mail address.
NUMBER, ADDRESS = -1, -2
#: Rounds of scoring patterns by instances and instances by patterns.
ROUNDS = 3
#: Known instances that a pattern needs, and the score from which a new instance counts.
LEAST_KNOWN, LEAST_SCORE = 3, 0.75
#: Characters before and after an identifier that its patterns are taken from.
CONTEXT = 48

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_OTHER = re.compile(r"[0-9][0-9A-Za-z().+/@_-]*+(?: [(0-9][0-9().-]*+)*+").finditer
_SPELLED = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?: @ [\w-]++(?:\.[\w-]++)*+"
    r"|(?: at | ?[(\[{]at[)\]}] ?)[\w-]++(?:(?: dot | ?[(\[{]dot[)\]}] ?|\.)[\w-]++)++)",
    re.IGNORECASE,
).finditer
_AROUND = re.compile(r"(?<!\S)[^\s@]++@\S++").finditer
_DIGIT = re.compile("[0-9]").search
_NO_DIGIT = re.compile("[^0-9]+").sub


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(kind, start, end)`` by format, leftmost first and not overlapping within a kind."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _DOMAIN(text, at)):
            last = match.end()
            spans.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if not _DIGIT(text):
        return spans
    spans += [(1, *m.span()) for m in _IP(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD(text):
        digits = _NO_DIGIT("", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    spans += [(3, *m.span()) for m in _PHONE(text) if 8 <= len(_NO_DIGIT("", m[0])) <= 15]
    return spans


def other_addresses(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Whole words around an at sign, and addresses with the sign apart or spelled out."""
    spans = [m.span() for m in _SPELLED(text)]
    for match in _AROUND(text) if "@" in text else ():
        word = match[0].rstrip(".,;:!?)>]}\"'")
        start = match.start() + len(word) - len(word := word.lstrip("(<[{\"'"))
        if not word.startswith("@") and not word.endswith("@"):
            spans.append((start, start + len(word)))
    taken = sorted((s, e) for _, s, e in known)
    ends = list(accumulate((e for _, e in taken), max))
    found, last = [], 0
    for start, end in sorted(spans):
        before = bisect_left(taken, (end,))
        if start >= last and not (before and ends[before - 1] > start):
            found.append((ADDRESS, start, end))
            last = end
    return found


def other_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates outside the known spans: possible addresses, and strings with four digits or more."""
    found = other_addresses(text, known)
    taken = sorted((s, e) for _, s, e in known + found)
    at = 0
    for match in _OTHER(text) if _DIGIT(text) else ():
        start, end = match.start(), match.start() + len(match[0].rstrip("().+/@_- "))
        low = max(0, start - CONTEXT)
        while start > low and text[start - 1] in "(+":
            start -= 1
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        overlaps = at < len(taken) and taken[at][0] < end
        if not overlaps and sum(c.isdigit() for c in match[0]) >= 4:
            found.append((NUMBER, start, end))
    return found


def patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before an identifier, and the words on both sides of it."""
    before = text[max(0, start - CONTEXT) : start].lower().split()[-2:]
    after = text[end : end + CONTEXT].lower().split()[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _fits(kind: Column, digits: Column, at_sign: Column) -> Column:
    """Whether a new instance can be of a kind at all."""
    return F.when(at_sign, kind == 0).otherwise(
        ((kind == 1) & digits.between(4, 12)) | ((kind == 2) & digits.between(12, 19)) | ((kind == 3) & digits.between(7, 15))
    )


_SPAN = "struct<kind:int,start:int,end:int>"
_MENTION = "struct<kind:int,start:int,end:int,value:long,digits:int,at_sign:boolean,patterns:array<string>>"


def scan(docs: DataFrame) -> DataFrame:
    """Read every text once: ``doc_id, row, spans, mentions``.

    ``spans`` are known by format. ``mentions`` are these and all candidates,
    each with a hash of its value and the patterns it stands in.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    mentions_type = pa.list_(
        pa.struct(
            [
                ("kind", pa.int32()),
                ("start", pa.int32()),
                ("end", pa.int32()),
                ("value", pa.int64()),
                ("digits", pa.int32()),
                ("at_sign", pa.bool_()),
                ("patterns", pa.list_(pa.string())),
            ]
        )
    )

    def mention(text: str, kind: int, start: int, end: int) -> dict:
        value = text[start:end]
        digits = _NO_DIGIT("", value)
        key = xxhash.xxh64_intdigest((value if kind in (0, ADDRESS) else digits).encode("utf-8", "surrogatepass"))
        return {
            "kind": kind,
            "start": start,
            "end": end,
            "value": key - (1 << 63),
            "digits": len(digits),
            "at_sign": kind in (0, ADDRESS),
            "patterns": patterns(text, start, end),
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions = [], []
            for text in batch.column("text").to_pylist():
                known = known_spans(text or "")
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
                mentions.append([mention(text, *m) for m in known + other_spans(text or "", known)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(spans, spans_type), pa.array(mentions, mentions_type)],
                ["doc_id", "row", "spans", "mentions"],
            )

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(read, f"doc_id long, row long, spans array<{_SPAN}>, mentions array<{_MENTION}>")


def new_instances(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of patterns and values: ``value, kind`` of what was not known.

    ``edges`` has distinct ``pattern, value, known``; ``known`` is a kind, or negative.
    A pattern's trust in a kind is the sum of its values' scores for it over one
    more than the number of its values of any kind, given enough of them: values
    not known yet do not count against it. A value's score is what its most
    trusted pattern gives it. Seeds keep their score of one.
    """
    seeds = edges.where("known >= 0").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("score")).distinct()
    places = edges.select("pattern", "value").distinct()
    asked = staged(edges.where("known < 0").select("pattern", "value").distinct(), "asked")
    scores = seeds
    for _ in range(rounds):
        held = places.join(scores, "value")
        sizes = held.groupBy("pattern").agg(F.countDistinct("value").alias("values"))
        trust = (
            held.groupBy("pattern", "kind")
            .agg(F.sum("score").alias("sum"), F.count("*").alias("known"))
            .where(F.col("known") >= LEAST_KNOWN)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("sum") / (F.col("values") + 1)).alias("trust"))
        )
        found = asked.join(trust, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("score"))
        new = staged(found.where("score >= 0.5"), "instances")
        if new.isEmpty():
            break
        scores = seeds.unionByName(new).groupBy("value", "kind").agg(F.max("score").alias("score"))
    best = F.max(F.struct("score", F.negative("kind").alias("kind"))).alias("best")
    return new.groupBy("value").agg(best).where(F.col("best.score") >= LEAST_SCORE).select(
        "value", F.negative("best.kind").alias("kind")
    )


def find_identifiers(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """All personal data of every text: ``doc_id, known, spans``.

    Both are arrays of ``kind, start, end`` (a place in ``KINDS``, code points,
    end exclusive), in this order. ``known`` is found by format alone, ``spans``
    adds what contexts gave away. A null text counts as empty; repeated rows are
    each returned.
    """
    read = staged(scan(docs), "mentions")
    mentions = read.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value", F.col("kind").alias("known")).distinct()
    kinds = new_instances(staged(edges, "patterns"), rounds).withColumnRenamed("kind", "found")
    added = (
        mentions.where("kind < 0")
        .join(kinds, "value")
        .where(_fits(F.col("found"), F.col("digits"), F.col("at_sign")))
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.col("found").alias("kind"), "start", "end")).alias("added"))
    )
    none = F.array().cast(f"array<{_SPAN}>")
    return read.join(added, "row", "left").select(
        "doc_id",
        F.array_sort("spans").alias("known"),
        F.array_sort(F.concat("spans", F.coalesce("added", none))).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by format, a digest of these spans, and all spans."""
    found = find_identifiers(read_table(prepare(spark), data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(written("known"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
