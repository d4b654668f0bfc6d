"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned from a sample turn a vector into balanced binary codes. Codes
are cut into keys, one per table, and vectors that share a key in any table are
candidates. Those whose whole codes are close are compared by their original
values. How long keys are and how many tables there are follows from the number
of vectors and from the recall on sample pairs at the least cosine, so the
candidates of a vector stay few however large the collection is.

Groups of nearly equal vectors are settled first. Their members lie so close to
one head that all of them are linked, and another group often lies wholly
within or beyond reach of all of them, so pairs within groups need not be
formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sluice.llm.shared import key_share, linked_groups, prepare, staged
from sluice.session import read_table

LEAST_COSINE = 0.9
#: Share of pairs at the least cosine that the tables must find on the sample.
LEAST_RECALL = 0.96
#: Most bits that one rotation gives, most rotations, and bits of the code that is compared before vectors are.
CODE_BITS, MOST_ROTATIONS, COMPARED_BITS = 64, 256, 128
#: About the most vectors of one length that rotations are learned from, and sample pairs that recall is measured on.
SAMPLE_ROWS, SAMPLE_PAIRS = 4_000, 1_000
#: Members per part of a group that is compared member by member.
PART_ROWS = 64


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def rotations(rows: np.ndarray, rounds: int = 6) -> Iterator[np.ndarray]:
    """Projections of centred rows onto their main axes, each turned so that its signs lie close to the data."""
    _, _, axes = np.linalg.svd(rows.T @ rows)
    main = axes[:CODE_BITS].T
    low, rng = rows @ main, np.random.default_rng(3)
    while True:
        turn = np.linalg.qr(rng.standard_normal((main.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(low.T @ np.where(low @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        yield main @ turn


@dataclass
class HammingTables:
    """How vectors of one length get their keys: ``tables`` keys of ``key_bits`` bits each."""

    mean: np.ndarray
    projections: np.ndarray
    key_bits: int
    tables: int
    most_apart: int

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """One key per table for each row of bits; the table's number is part of it."""
        bits = bits[:, : self.key_bits * self.tables].reshape(len(bits), self.tables, self.key_bits)
        return bits @ (1 << np.arange(self.key_bits, dtype=np.int64)) + (np.arange(self.tables, dtype=np.int64) << 40)

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys, and the part of the code that is compared as two longs."""
        bits = (unit(rows) - self.mean) @ self.projections >= 0
        code = np.zeros((len(bits), COMPARED_BITS), bool)
        code[:, : min(COMPARED_BITS, bits.shape[1])] = bits[:, :COMPARED_BITS]
        return self.keys(bits), np.packbits(code, axis=1).view(np.int64)


def fit_tables(rows: np.ndarray, count: int, least_cosine: float, least_recall: float = LEAST_RECALL) -> HammingTables:
    """Learn tables for ``count`` vectors from a sample of them.

    Sample vectors are moved towards one another until their cosine to where
    they were is the least one. Of all key lengths that find enough of these
    pairs, the one with the fewest keys and expected candidates is taken. If
    none does, all vectors share one key.
    """
    rows = unit(rows)
    mean, rng = rows.mean(axis=0), np.random.default_rng(5)
    start = rows[rng.integers(len(rows), size=SAMPLE_PAIRS)]
    aside = rows[rng.integers(len(rows), size=SAMPLE_PAIRS)] + rng.standard_normal(start.shape) * 1e-6
    aside = unit(aside - (aside * start).sum(axis=1, keepdims=True) * start)
    moved = least_cosine * start + np.sqrt(1 - least_cosine**2) * aside
    best, found, differ = (np.inf, 0, 1), [], np.zeros((SAMPLE_PAIRS, 0), bool)
    for turn in rotations(rows - mean):
        found.append(turn)
        differ = np.concatenate([differ, ((start - mean) @ turn >= 0) != ((moved - mean) @ turn >= 0)], axis=1)
        if len(found).bit_count() > 1:
            continue
        before = best[0]
        for key_bits in range(2, 40):
            tables = differ.shape[1] // key_bits
            same = ~differ[:, : tables * key_bits].reshape(SAMPLE_PAIRS, tables, key_bits).any(axis=2)
            recall = np.maximum.accumulate(same, axis=1).mean(axis=0)
            if tables and recall[-1] >= least_recall:
                tables = int((recall >= least_recall).argmax()) + 1
                best = min(best, (tables * (1 + count / 2**key_bits), key_bits, tables))
        if len(found) == MOST_ROTATIONS or best[0] > 0.9 * before < np.inf:
            break
    apart = differ[:, :COMPARED_BITS].sum(axis=1)
    limit = int(apart.mean() + 5 * apart.std()) + 2 if best[1] else COMPARED_BITS
    width = max(best[1] * best[2], min(COMPARED_BITS, differ.shape[1]))
    return HammingTables(mean, np.concatenate(found, axis=1)[:, :width], best[1], best[2], limit)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), pc.list_value_length(column).to_numpy()
    if (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    rows = np.zeros((len(sizes), sizes.max()))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


@F.arrow_udf(DoubleType())
def angle(a: pa.Array, b: pa.Array) -> pa.Array:
    """Angle between vectors in radians, from their cosine in double precision."""
    if not len(a):
        return pa.array([], pa.float64())
    x, y = _matrix(a), _matrix(b)
    cosine = np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
    return pa.array(np.arccos(np.clip(cosine, -1, 1)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, two hashes of the vector and the vector, where it can be compared at all."""
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~unfit & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(fit).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    return rows.select("vec_id", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"), "vector")


def learned_tables(distinct: DataFrame, least_cosine: float) -> dict[int, HammingTables]:
    """Tables for every length of vector, each learned from a bounded sample."""
    counts = {r["width"]: r["count"] for r in distinct.groupBy("width").count().collect()}
    shares = distinct.sparkSession.createDataFrame([(w, min(1.0, SAMPLE_ROWS / n)) for w, n in counts.items()], "width int, share double")
    picked = distinct.join(F.broadcast(shares), "width").where(key_share(F.col("id"), F.lit("rotate")) < F.col("share"))
    sample = picked.select("id", "width", "vector").orderBy("id").toArrow()
    found = {}
    for width, count in counts.items():
        rows = sample.filter(pc.equal(sample["width"], width))["vector"].combine_chunks()
        found[width] = fit_tables(_matrix(rows) if len(rows) else np.eye(1, width), count, least_cosine)
    return found


def table_keys(distinct: DataFrame, tables: dict[int, HammingTables]) -> DataFrame:
    """``id, width, key, c1, c2``: a row per vector and table, with the vector's code."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch.column("width")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("width"), width))
                keys, code = tables[width].encode(_matrix(rows.column("vector")))
                columns = [rows.column("id"), rows.column("width"), pa.array(list(keys), pa.list_(pa.int64())), *map(pa.array, code.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "width", "keys", "c1", "c2"])

    coded = distinct.select("id", "width", "vector").mapInArrow(encode, "id long, width int, keys array<long>, c1 long, c2 long")
    return coded.select("id", "width", F.explode("keys").alias("key"), "c1", "c2")


def links_by_member(pairs: DataFrame, members: DataFrame, least_cosine: float) -> DataFrame:
    """Count links between the members of pairs of groups: ``a, b, id, n``.

    ``members`` has ``head, id, copies, vector, total``. Groups are cut into parts,
    and two parts are compared by one product of matrices, so that no row per
    pair is ever written.
    """
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("total") / PART_ROWS))
    parts = members.groupBy("head", part.alias("part")).agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
    side = lambda name: parts.select(F.col("head").alias(name), F.col("rows").alias(f"{name}_rows"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                a, b = batch.column("a_rows")[i].values, batch.column("b_rows")[i].values
                near = unit(_matrix(a.field("vector"))) @ unit(_matrix(b.field("vector"))).T >= least_cosine
                n = np.concatenate([near @ b.field("copies").to_numpy(), a.field("copies").to_numpy() @ near])
                heads = [pa.array(np.full(len(n), batch.column(c)[i].as_py())) for c in "ab"]
                found = pa.RecordBatch.from_arrays([*heads, pa.concat_arrays([a.field("id"), b.field("id")]), pa.array(n)], ["a", "b", "id", "n"])
                yield found.filter(pa.array(n > 0))

    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(count, "a long, b long, id long, n long")


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors by cosine: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` that links lead to, and ``kept`` marks it. Links never lie
    below ``least_cosine``; of those above, the tables find nearly all. Vectors of
    different lengths never link, and null, empty, zero or not finite ones link
    with nothing. Repeated rows are each returned and counted; rows without
    ``vec_id`` get the links of other rows with their vector. An empty table
    gives no rows.
    """
    reach = float(np.arccos(least_cosine))
    half = reach / 2 - 1e-6  # members this close to their head are all within reach of one another
    usable = staged(usable_vectors(vectors), "vectors")
    same = usable.groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(
        same.join(usable.select("vec_id", "vector"), F.col("id") == F.col("vec_id")).drop("vec_id").dropDuplicates(["id"]).withColumn("width", F.size("vector")),
        "distinct",
    )
    tables = learned_tables(distinct, least_cosine)
    keys = staged(table_keys(distinct, tables), "keys")

    # Heads: each bucket names its first member in hashed order; most buckets of a tight group name the same one.
    bucket = ["width", "key"]
    first = keys.groupBy(bucket).agg(F.min_by("id", F.xxhash64("id")).alias("head"))
    named = keys.join(first, bucket).groupBy("id").agg(F.mode("head", True).alias("head"))
    rows = distinct.select("id", "vector", "copies")
    heads = distinct.select(F.col("id").alias("head"), F.col("vector").alias("head_vector"))
    close = staged(
        rows.join(named, "id").join(heads, "head").withColumn("off", angle("vector", "head_vector")).select("id", "copies", "head", "off"),
        "close",
    )
    own = close.where((F.col("id") == F.col("head")) | (F.col("off") > half)).select(F.col("id").alias("top"))
    members = staged(
        close.join(own, F.col("head") == F.col("top"), "left").select(
            "id",
            "copies",
            F.when((F.col("off") <= half) & F.col("top").isNotNull() & (F.col("id") != F.col("head")), F.col("head")).otherwise(F.col("id")).alias("head"),
            "off",
        ),
        "members",
    )
    members = members.withColumn("off", F.when(F.col("id") == F.col("head"), 0.0).otherwise(F.col("off")))
    groups = staged(members.groupBy("head").agg(F.sum("copies").alias("total"), F.max("off").alias("radius")), "groups")

    # Members may lie within reach of another group whose head shares no key with theirs, so a group has the keys of
    # them all. Where one member alone has a key, its code tells whether a shared key is worth a look.
    keyed = keys.join(members.select("id", "head"), "id").groupBy("head", *bucket)
    code = [F.when(F.count("*") == 1, F.first(c)).alias(c) for c in ("c1", "c2")]
    group_keys = staged(keyed.agg(*code), "group-keys")
    x, y = group_keys.alias("x"), group_keys.alias("y")
    bits = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("c1", "c2"))
    near_codes = F.coalesce(bits <= max([t.most_apart for t in tables.values()], default=0), F.lit(True))
    pairs = x.join(y, bucket).where((F.col("x.head") < F.col("y.head")) & near_codes)
    pairs = pairs.select(F.col("x.head").alias("a"), F.col("y.head").alias("b")).distinct()
    side = lambda name: groups.join(distinct.select(F.col("id").alias("head"), "vector"), "head").select(
        F.col("head").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("vector", "total", "radius")]
    )
    apart = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("apart", angle("a_vector", "b_vector"))
        .drop("a_vector", "b_vector")
        .withColumn("spread", F.col("a_radius") + F.col("b_radius"))
    )
    found = staged(apart.where(F.col("apart") <= reach + F.col("spread") + 1e-9), "pairs")
    single = F.col("spread") == 0
    whole = found.where((single & (F.cos("apart") >= least_cosine)) | (~single & (F.col("apart") + F.col("spread") < reach - 1e-6)))
    partly = found.where(~single & (F.col("apart") + F.col("spread") >= reach - 1e-6))
    told = members.join(distinct.select("id", "vector"), "id").join(groups.select("head", "total"), "head")
    counts = staged(links_by_member(partly, told, least_cosine), "counts")

    totals = F.array(F.struct(F.col("a").alias("head"), F.col("b_total").alias("n")), F.struct(F.col("b").alias("head"), F.col("a_total").alias("n")))
    by_head = whole.select(F.explode(totals).alias("e")).groupBy("e.head").agg(F.sum("e.n").alias("by_head"))
    by_row = counts.groupBy("id").agg(F.sum("n").alias("by_row"))
    # All members of a group are linked, so one link between two groups joins them.
    joined = linked_groups(members.select(F.col("id").alias("a"), F.col("head").alias("b")).unionByName(whole.select("a", "b")).unionByName(counts.select("a", "b").distinct()))
    counted = (
        members.join(groups, "head")
        .join(by_head, "head", "left")
        .join(by_row, "id", "left")
        .join(joined, F.col("id") == F.col("node"), "left")
        .select(
            "id",
            (F.col("total") - 1 + F.coalesce("by_head", F.lit(0)) + F.coalesce("by_row", F.lit(0))).alias("links"),
            F.coalesce("group", "id").alias("lowest"),
        )
    )
    named = same.join(counted, "id").select("h1", "h2", "links", "lowest")
    hashed = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector")).select(
        "vec_id", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")
    )
    lowest = F.coalesce("lowest", "vec_id")
    return hashed.join(named, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), lowest.alias("component_id"), F.coalesce(F.col("vec_id") == lowest, F.lit(True)).alias("kept")
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the one that stays."""
    return near_vectors(read_table(prepare(spark), data_dir, "embeddings"))
