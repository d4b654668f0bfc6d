"""Pack documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled greedily with the longest piece that fits.
If a gap stays, its smallest piece is taken out again when two unpacked pieces
fill the larger gap more tightly. Texts are read once, to find the length of
each document in tokens; packing moves only lengths, and tokens meet their
places afterwards. Pieces are dealt into
groups by hash, each large enough that its last, half-full sequences don't count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import prepare, staged
from sluice.session import read_table

SEQUENCE_TOKENS = 2048
#: Token id that ends every document.
END_ID = 0
#: The tokenizer's file; variables are filled in where the tokenizer runs.
TOKENIZER_FILE = "$TOKENIZER_DIR/word_bpe_49k.json"
#: Pieces per group.
GROUP_ROWS = 60_000
#: Words whose ids a task remembers.
CACHED_WORDS = 600_000

#: A word of plain Latin letters with plain signs after it: one unit of the tokenizer for each of the two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,:;!?*%$#&|]*)").fullmatch
#: White space for ``str.split`` but not for tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]").search


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenised once.

    For a tokenizer that drops white space and marks the end of every unit in
    its tokens, a text's ids are those of its words in turn. Plain words are
    tokenised many at a time and told apart by these marks; others one by one.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.limit = cached_words
        self.words: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _add(self, words: set[str]) -> dict[str, bytes]:
        plain, other = {}, []
        for word in words:
            if match := _PLAIN(word):
                plain[word] = (match[1].lower(), match[2])
            else:
                other.append(word)
        units = list({unit for pair in plain.values() for unit in pair}.difference(self.words))
        found = {}
        if units:
            ids = np.frombuffer(self._encode([" ".join(units)])[0], "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            found = {unit: data[s:e] for unit, s, e in zip(units, [0, *ends[:-1]], ends, strict=True)}
        whole = {word: b"".join(found.get(u) or self.words.get(u, b"") for u in pair) for word, pair in plain.items()}
        return found | whole | dict(zip(other, self._encode(other), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without special tokens."""
        whole = {i for i, text in enumerate(texts) if _SEPARATORS(text)}
        split = [[] if i in whole else text.split() for i, text in enumerate(texts)]
        found = self._add(set().union(*split).difference(self.words))
        self.words.update(found)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for i in whole:
            ids[i] = self._encode([texts[i]])[0]
        if len(self.words) > self.limit:  # frequent words came early and stay; the latest served this batch alone
            for word in found:
                del self.words[word]
        return ids


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process and file."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def token_pieces(
    docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Cut every document into pieces of at most ``tokens`` ids.

    Returns ``row, doc_id, piece, start, length, ids``; ``ids`` are little-endian
    32-bit numbers. Only documents longer than a sequence are cut. ``row`` tells
    apart documents that repeat a ``doc_id``, such as the copies in a mix; it
    holds for one read of the documents, so write the pieces to use it again.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * tokens
    names = ["row", "doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            rows: list[tuple] = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            keys = zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)
            for key, ids in zip(keys, tokenizer.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((*key, piece, at // 4, len(part) // 4, part))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(cut, "row long, doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length from 1 to ``size``."""
    order = np.argsort(lengths, kind="stable")
    places = np.split(order, np.searchsorted(lengths[order], np.arange(1, size + 1)))
    left = [p.tolist() for p in places]  # by length, what is not packed yet
    there = rising = 0  # lengths that are left, as bits from 0 up and from `size` down
    for length, rows in enumerate(left):
        if rows:
            there |= 1 << length
            rising |= 1 << (size - length)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0

    def take(length: int) -> int:
        nonlocal there, rising
        row = left[length].pop()
        if not left[length]:
            there ^= 1 << length
            rising ^= 1 << (size - length)
        return row

    while there:
        held: list[tuple[int, int]] = []
        gap = size
        while fits := there & ((2 << gap) - 1):
            length = fits.bit_length() - 1
            held.append((length, take(length)))
            gap -= length
        while gap:
            smallest, row = held[-1]
            for total in range(gap + smallest, smallest, -1):
                pairs = there & (rising >> (size - total))
                if total % 2 == 0 and len(left[total // 2]) == 1:
                    pairs &= ~(1 << (total // 2))
                if pairs:
                    break
            else:
                break
            longer = pairs.bit_length() - 1
            held.pop()
            held += [(longer, take(longer)), (total - longer, take(total - longer))]
            held.sort(reverse=True)
            if not left[smallest]:
                there |= 1 << smallest
                rising |= 1 << (size - smallest)
            left[smallest].append(row)
            gap += smallest - total
        at = 0
        for length, row in held:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def place_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``row``, a ``doc_id``, a ``piece`` and a ``length``."""
    groups = max(1, -(-pieces.count() // group_rows))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    schema = dealt.drop("group").schema.simpleString()[len("struct<") : -1].replace(":", " ")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "row"], kind="stable", ignore_index=True)
        sequence, rows["offset"] = best_two_fit(rows["length"].to_numpy(np.int64), tokens)
        rows["sequence_id"] = (rows["group"].to_numpy(np.int64) << 32) + sequence
        return rows.drop(columns="group")

    columns = [*pieces.columns, "sequence_id", "offset"]
    return dealt.groupBy("group").applyInPandas(
        lambda rows: pack(rows)[columns], f"{schema}, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The tokens of each piece of each document, and where they lie in the packed sequences.

    Returns ``row, doc_id, piece, start, length, ids, sequence_id, offset``; ``ids``
    are little-endian 32-bit numbers, and the pieces of a sequence in the order of
    their ``offset`` are its content. A null text counts as empty and gives the end
    token alone. Repeated rows are packed each on its own. An empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, tokens, end_id), "pieces")
    places = place_pieces(pieces.select("row", "doc_id", "piece", "length"), tokens).drop("doc_id", "length")
    return pieces.join(places, ["row", "piece"]).select(*pieces.columns, "sequence_id", "offset")


def packed_sequences(
    docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The sequences themselves: ``sequence_id, doc_ids, ids``.

    ``ids`` are little-endian 32-bit numbers, and ``doc_ids`` the documents in
    their order, null for those without an id. Every row of ``docs`` is in there
    exactly once, by the rules of :func:`pack_documents`.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    whole = pack_documents(docs, tokenizer_file, tokens, end_id).groupBy("sequence_id").agg(parts.alias("parts"))
    return whole.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def packed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = pack_documents(read_table(prepare(spark), data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
