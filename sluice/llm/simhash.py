"""Near duplicates by SimHash: 64-bit fingerprints linked when few bits differ.

Fingerprints are sorted by their rank in Gray order, in which neighbours share
most bits. Neighbours are grouped, the bits that a group shares move up into
its parent, and each node keeps only the bits its parents do not hold. A search
walks down from the top, adds up the differing bits and leaves a whole group as
soon as there are too many. The top of this index, one pattern per block of
fingerprints, tells which blocks a fingerprint has to visit; each block is
searched in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import linked_groups, prepare, staged
from sluice.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints per block of the index; a block and its visitors fit one task many times over.
BLOCK_ROWS = 1 << 17
#: Tasks that share the visitors of one block.
SLICES = 4
#: Children per node.
FAN = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as an unsigned number.

    A-Z are lower-cased, words are runs without white space, and each shingle
    counts as often as it occurs. Fewer words than a shingle needs form one
    shingle; no word at all gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, n = xxhash.xxh64_intdigest, max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    hashes = np.fromiter(
        (digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text as ``content``, and the signed 64-bit ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.array(marks, np.uint64).view(np.int64))], ["doc_id", "content", "fingerprint"]
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    return rows.mapInArrow(run, "doc_id long, content long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """Place of a code in Gray order, as a long that sorts like an unsigned one."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


class GrayIndex:
    """A tree over codes in Gray order; every node holds the bits all its children share."""

    def __init__(self, codes: np.ndarray, known: np.ndarray | None = None, fan: int = FAN):
        """``known`` masks the bits that count, all by default."""
        self.fan = fan
        pattern = codes
        mask = np.full(len(codes), ~np.uint64(0)) if known is None else known
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(pattern) > fan:
            first = np.arange(0, len(pattern), fan)
            member = np.arange(len(pattern)) // fan
            differ = np.bitwise_or.reduceat(pattern ^ pattern[first][member], first)
            shared = np.bitwise_and.reduceat(mask, first) & ~differ
            self.levels.append((pattern, mask & ~shared[member]))
            pattern, mask = pattern[first] & shared, shared
        self.levels.append((pattern, mask))

    def search(self, codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``codes``, place in the index) that differ in at most ``bits`` known bits."""
        pattern, mask = self.levels[-1]
        query = np.repeat(np.arange(len(codes)), len(pattern))
        node = np.tile(np.arange(len(pattern)), len(codes))
        differ = np.bitwise_count((codes[query] ^ pattern[node]) & mask[node])
        for pattern, mask in [*self.levels[-2::-1], (None, None)]:
            near = differ <= bits
            query, node, differ = query[near], node[near], differ[near]
            if pattern is None:
                break
            query, differ = np.repeat(query, self.fan), np.repeat(differ, self.fan)
            node = (node[:, None] * self.fan + np.arange(self.fan)).ravel()
            there = node < len(pattern)
            query, node, differ = query[there], node[there], differ[there]
            differ = differ + np.bitwise_count((codes[query] ^ pattern[node]) & mask[node])
        return query, node


def _lowest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the lowest place that the links a-b lead to."""
    low = np.arange(size)
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if np.array_equal(low, before):
            return low


def fingerprint_links(codes: DataFrame, bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all codes within ``bits`` of one another.

    ``codes`` has distinct ``fingerprint`` values and an ``id`` for each. Of the
    pairs found in one block only as many links are returned as are needed to
    keep what they join together, never more than the block's rows.
    """
    ranked = codes.select("id", "fingerprint", gray_rank(F.col("fingerprint")).alias("rank"))
    blocks = max(1, -(-codes.count() // block_rows))
    cuts = np.zeros(0, np.int64)
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = np.unique(ranked.agg(F.percentile_approx("rank", shares, 10_000)).first()[0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.searchsorted(cuts, batch.column("rank").to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], [*batch.schema.names, "block"])

    ranked = staged(ranked.mapInArrow(place, "id long, fingerprint long, rank long, block int"), "ranks")
    tops = (
        ranked.groupBy("block")
        .agg(F.bit_and("fingerprint").alias("every"), F.bit_or("fingerprint").alias("any"), F.min("rank").alias("rank"))
        .orderBy("rank")
        .toPandas()
    )
    number = tops["block"].to_numpy(np.int64)
    every, any_ = (tops[c].to_numpy(np.int64).view(np.uint64) for c in ("every", "any"))
    top = GrayIndex(every, ~(every ^ any_))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("fingerprint").to_numpy().view(np.uint64)
            home, ids = batch.column("block").to_numpy(), batch.column("id").to_numpy()
            row, at = top.search(code, bits)
            guest = number[at] > home[row]  # a pair of blocks is searched from one side only
            row, to = np.concatenate([np.arange(len(code)), row[guest]]), np.concatenate([home, number[at][guest]])
            own = np.arange(len(row)) < len(code)
            slice_ = (code[row] % np.uint64(SLICES)).astype(np.int32)
            # A block's own codes go to all its slices and are searched for in one of them.
            copies = np.where(own, SLICES, 1)
            row, to, own, slice_ = (np.repeat(x, copies) for x in (row, to, own, slice_))
            turn = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array(to.astype(np.int32)),
                    "slice": pa.array(np.where(own, turn, slice_).astype(np.int32)),
                    "member": pa.array(own),
                    "asks": pa.array(~own | (turn == slice_)),
                    "id": pa.array(ids[row]),
                    "fingerprint": pa.array(code[row].view(np.int64)),
                }
            )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        code = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        rank = code.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        order = np.argsort(rank, kind="stable")
        member = order[rows["member"].to_numpy(bool)[order]]
        asks = order[rows["asks"].to_numpy(bool)[order]]
        low = np.arange(len(code))
        if len(member):
            index = GrayIndex(code[member])
            a, b = [], []
            for start in range(0, len(asks), 1024):
                part = asks[start : start + 1024]
                query, found = index.search(code[part], bits)
                other = part[query] != member[found]
                a.append(part[query][other])
                b.append(member[found][other])
            if a:
                low = _lowest_linked(len(code), np.concatenate(a), np.concatenate(b))
        ids = rows["id"].to_numpy()
        joined = low != np.arange(len(low))
        return pd.DataFrame({"a": ids[joined], "b": ids[low[joined]]})

    visits = ranked.select("id", "fingerprint", "block").mapInArrow(
        visit, "block int, slice int, member boolean, asks boolean, id long, fingerprint long"
    )
    return visits.groupBy("block", "slice").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, content, fingerprint, component_id``.

    ``content`` is a hash of the text, which tells apart rows that repeat a ``doc_id``.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Rows with one fingerprint share it; rows without
    ``doc_id`` get a group only through rows that have one. Null and empty
    texts have fingerprint zero and are linked like any other. An empty table
    gives no rows; other columns are not looked at.
    """
    marks = staged(fingerprints(docs, shingle_words), "fingerprints")
    classes = staged(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"), "classes")
    groups = linked_groups(fingerprint_links(classes, bits))
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("group", "id").alias("component_id")
    )
    return marks.join(named, "fingerprint", "left").select("doc_id", "content", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group, all columns unchanged.

    Where different texts share a ``doc_id``, each is kept or dropped by its own
    group. Rows without ``doc_id`` stay, and so do repeats of a kept row.
    """
    found = near_duplicates(docs, shingle_words, bits)
    dropped = staged(found.where("doc_id > component_id").select(F.col("doc_id").alias("dropped_id"), "content").distinct(), "dropped")
    same = (docs["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["content"])
    return docs.join(dropped, same, "left_anti")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    found = near_duplicates(read_table(prepare(spark), data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
