"""Merkle manifest of a dataset: one digest that vouches for every document.

Documents are the leaves of one tree per source, and the roots of these trees
are the leaves of a last one. Trees are built in aligned blocks, each by one
task: a block's leaves start at a multiple of its size, so its nodes are final
whatever else the tree holds. Nodes are written to a log in the order in which
they are completed. Where a node lies in that postorder follows from the sizes
of the subtrees before it, so a proof finds the siblings on its way up by
position, without any links between nodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import prepare, staged
from sluice.session import read_table

#: Children per node.
FAN = 3
#: Levels that one task builds: a block has at most ``FAN ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 8
#: Fields of a document that its leaf vouches for, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

LOG = "tree long, size long, level int, index long, position long, digest string"
STEPS = "array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """A built manifest.

    ``leaves`` has ``doc_id, tree, size, index, digest`` and any further columns
    of the rows it was built from; ``log`` the nodes of the sources' trees by
    ``tree`` and ``position``, and ``top_log`` those of the last tree.
    """

    leaves: DataFrame
    log: DataFrame
    top_log: DataFrame
    block_levels: int


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; ``-`` stands for null."""
    texts = [fields[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree with so many of them."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def positions(level: int, index: np.ndarray, size: int) -> np.ndarray:
    """Places of the nodes ``index`` of one level in the order in which a tree's nodes are completed.

    Up to a node's last leaf, all nodes of its own and lower levels are
    complete; of higher levels, those that end before its first leaf are.
    """
    last = np.minimum((index + 1) * FAN**level, size)
    lower = sum(-(-last // FAN**below) for below in range(level + 1))
    higher = sum((index // FAN**above for above in range(1, height(size) - level + 1)), np.zeros_like(index))
    return lower + higher - 1


def in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of every ``group`` by ``order``: ``index`` from 0, and ``size``, the group's rows.

    One range sort over all groups; prefix sums then run over its partitions,
    not over rows, so a group of any size is spread over many tasks.
    """
    at = F.monotonically_increasing_id()
    placed = staged(rows.orderBy(group, *order).withColumn("at", at).withColumn("part", F.shiftright("at", 33)), "in-order")
    parts = placed.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("g")
    before = F.sum("n").over(whole.orderBy("p")) - F.col("n")
    parts = parts.select("g", "p", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    joined = placed.join(parts, F.col(group).eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return joined.withColumn("index", F.col("at") + F.col("shift")).drop("g", "p", "at", "part", "shift")


def _node_rows(tree: int, size: int, level: int, index: np.ndarray, digests: list[str]) -> pa.Table:
    same = lambda value, kind: pa.array(np.full(len(index), value), kind)
    columns = [same(tree, pa.int64()), same(size, pa.int64()), same(level, pa.int32()), pa.array(index), pa.array(positions(level, index, size)), pa.array(digests, pa.string())]
    return pa.table(columns, ["tree", "size", "level", "index", "position", "digest"])


def append_log(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build all trees: rows ``tree, size, index, digest`` in, the log of their nodes out.

    Every round builds ``block_levels`` levels of all trees, in tasks of at most
    ``FAN ** block_levels`` nodes each.
    """
    spark, block = leaves.sparkSession, FAN**block_levels

    def build(start: int):
        def run(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("index")
            tree, size = nodes["tree"][0].as_py(), nodes["size"][0].as_py()
            index, digests = nodes["index"].to_numpy(), nodes["digest"].to_pylist()
            made = [_node_rows(tree, size, start, index, digests)] if start == 0 else []
            for level in range(start + 1, min(start + block_levels, height(size)) + 1):
                digests = [sha256("".join(digests[i : i + FAN]).encode()).hexdigest() for i in range(0, len(digests), FAN)]
                index = np.arange(len(digests)) + index[0] // FAN
                made.append(_node_rows(tree, size, level, index, digests))
            return pa.concat_tables(made).sort_by("position")

        return run

    most = leaves.agg(F.max("size")).first()[0] or 0
    log, nodes = spark.createDataFrame([], LOG), leaves.select("tree", "size", "index", "digest")
    for start in range(0, max(1, height(most)), block_levels):
        blocks = nodes.groupBy("tree", F.floor(F.col("index") / block).alias("block"))
        made = staged(blocks.applyInArrow(build(start), LOG), "log")
        log = made if start == 0 else log.unionByName(made)
        # Trees that are complete have a single node on their last level.
        nodes = made.where((F.col("level") == start + block_levels) & (F.col("size") > FAN ** (start + block_levels)))
    return log


def roots(log: DataFrame) -> DataFrame:
    """``tree, digest`` of the node that completes each tree."""
    return log.groupBy("tree").agg(F.max_by("digest", "position").alias("digest"))


def block_ways(nodes: pa.Table, block: int, start: int, levels: int) -> list[tuple]:
    """For every lowest node of a block its way up to the very top.

    A way is a tuple of steps, each with the joined digests of the siblings
    before and after. ``nodes`` are the block's part of the log and one row with
    the steps above the block. Siblings are found by their position in the log.
    """
    above = nodes.filter(pc.is_null(nodes["position"]))["steps"][0].as_py()
    nodes = nodes.filter(pc.is_valid(nodes["position"])).sort_by("position")
    size, there, digests = nodes["size"][0].as_py(), nodes["position"].to_numpy(), nodes["digest"].to_pylist()
    ways = [tuple((step["before"], step["after"]) for step in above)]
    for level in range(min(start + levels, height(size)) - 1, start - 1, -1):
        width = FAN ** (start + levels - level)
        index = np.arange(block * width, min((block + 1) * width, -(-size // FAN**level)))
        row = [digests[i] for i in np.searchsorted(there, positions(level, index, size))]
        runs = [row[i - i % FAN : i - i % FAN + FAN] for i in range(len(row))]
        ways = [
            (("".join(run[: i % FAN]), "".join(run[i % FAN + 1 :])), *ways[i // FAN]) for i, run in enumerate(runs)
        ]
    return ways


def _blocks(log: DataFrame, above: DataFrame, start: int, levels: int) -> DataFrame:
    """Rows for :func:`block_ways`: the log's levels from ``start`` on, and the steps above every block."""
    top, none = start + levels, F.lit(None)
    nodes = log.where((F.col("level") >= start) & (F.col("level") < top) & (F.col("size") > (FAN**start if start else 0)))
    block = F.floor(F.col("index") / F.pow(F.lit(float(FAN)), F.lit(top) - F.col("level")))
    nodes = nodes.select("tree", "size", "position", "digest", block.alias("block"), none.cast(STEPS).alias("steps"))
    steps = above.select("tree", "size", none.cast("long").alias("position"), none.cast("string").alias("digest"), F.col("index").alias("block"), "steps")
    return nodes.unionByName(steps)


def steps_above(log: DataFrame, tops: DataFrame, levels: int, leaves: bool) -> DataFrame:
    """``tree, size, index, steps``: the steps from nodes up to the very top.

    ``tops`` has ``tree, size, steps`` for what lies above each tree's own root.
    The nodes are the leaves, or else the roots of the lowest blocks.
    """
    found = None
    for start in reversed(range(0, max(1, height(tops.agg(F.max("size")).first()[0] or 0)), levels)):
        complete = (F.col("size") <= FAN ** (start + levels)) & (F.col("size") > (FAN**start if start else 0))
        above = tops.where(complete).select("tree", "size", F.lit(0).cast("long").alias("index"), "steps")
        above = above if found is None else found.unionByName(above)
        if start == 0 and not leaves:
            return above

        def climb(key: tuple, nodes: pa.Table, *, start: int = start) -> pa.Table:
            tree, block, size = key[0].as_py(), key[1].as_py(), nodes["size"][0].as_py()
            ways = block_ways(nodes, block, start, levels)
            steps = [[{"before": before, "after": after} for before, after in way] for way in ways]
            kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
            first = block * FAN**levels
            columns = [pa.array([tree] * len(ways), pa.int64()), pa.array([size] * len(ways), pa.int64())]
            return pa.table([*columns, pa.array(range(first, first + len(ways)), pa.int64()), pa.array(steps, kind)], ["tree", "size", "index", "steps"])

        groups = _blocks(log, above, start, levels).groupBy("tree", "block")
        found = staged(groups.applyInArrow(climb, f"tree long, size long, index long, steps {STEPS}"), "steps")
    return found


def build_manifest(documents: DataFrame, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the trees over rows with ``doc_id``, ``source``, the leaf's ``digest`` and a ``claimed`` one.

    Leaves ascend by ``doc_id`` within their source, null first, and by digest
    where ids repeat. Sources ascend by code point, null first. An empty table
    gives an empty manifest without a root.
    """
    rows = in_order(documents.select("doc_id", "source", "digest", "claimed"), "source", ["doc_id", "digest", "claimed"])
    sources = in_order(rows.select("source", F.lit(0).cast("long").alias("tree")).distinct(), "tree", ["source"])
    sources = staged(sources.select("tree", "size", "index", F.col("source").alias("name")), "sources")
    trees = sources.select(F.col("index").alias("tree"), "name")
    leaves = staged(rows.join(trees, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"), "leaves")
    log = append_log(leaves, block_levels)
    subroots = sources.drop("name").join(roots(log).select(F.col("tree").alias("index"), "digest"), "index")
    return Manifest(leaves, log, append_log(staged(subroots, "subroots"), block_levels), block_levels)


def verify_documents(manifest: Manifest) -> DataFrame:
    """Prove every document, and fold the digest it is claimed to have up to the root.

    Returns ``doc_id, leaf, subroot, root, siblings, folded_root, verified``.
    ``siblings`` are the digests of the proof, joined level by level from left
    to right. A document is verified when its claimed digest leads to the root.
    """
    levels, top = manifest.block_levels, manifest.top_log
    tops = top.where("level = 0 AND index = 0").select("tree", "size", F.array().cast(STEPS).alias("steps"))
    sources = (
        steps_above(top, tops, levels, leaves=True)
        .join(roots(top).withColumnRenamed("digest", "root"), "tree")
        .select(F.col("index").alias("tree"), "root", "steps")
        .join(roots(manifest.log).withColumnRenamed("digest", "subroot"), "tree")
        .join(manifest.log.where("level = 0 AND index = 0").select("tree", "size"), "tree")
    )
    sources = staged(sources, "roots")
    names = ["doc_id", "tree", "leaf", "siblings", "folded_root"]

    def check(key: tuple, asked: pa.Table, nodes: pa.Table) -> pa.Table:
        block = key[1].as_py()
        ways, siblings, folded = block_ways(nodes, block, 0, levels), [], []
        for index, digest in zip(asked["index"].to_pylist(), asked["claimed"].to_pylist(), strict=True):
            way = ways[index - block * FAN**levels]
            siblings.append("".join(before + after for before, after in way))
            for before, after in way:
                digest = sha256((before + digest + after).encode()).hexdigest()
            folded.append(digest)
        return pa.table([asked["doc_id"], asked["tree"], asked["digest"], pa.array(siblings, pa.string()), pa.array(folded, pa.string())], names)

    asked = manifest.leaves.select("tree", F.floor(F.col("index") / FAN**levels).alias("block"), "doc_id", "index", "digest", "claimed")
    nodes = _blocks(manifest.log, steps_above(manifest.log, sources, levels, leaves=False), 0, levels)
    proofs = asked.groupBy("tree", "block").cogroup(nodes.groupBy("tree", "block")).applyInArrow(
        check, "doc_id long, tree long, leaf string, siblings string, folded_root string"
    )
    return proofs.join(sources.select("tree", "subroot", "root"), "tree").select(
        "doc_id", "leaf", "subroot", "root", "siblings", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_leaves(docs: DataFrame, claimed_text: Column | None = None) -> DataFrame:
    """``doc_id, source, digest, claimed`` of every document; ``claimed`` has another text in place of its own."""
    fields = {name: F.col(name) for name in FIELDS}
    claimed = fields | {"text": F.col("text") if claimed_text is None else claimed_text}
    return docs.select("doc_id", "source", leaf_digest(fields).alias("digest"), leaf_digest(claimed).alias("claimed"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proof of every document, checked for half of them against a copy that lost its line ends.

    Only documents with several lines fail: their copy is another text.
    """
    docs = read_table(prepare(spark), data_dir, "documents")
    copied = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    without_lines = F.when(copied, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = verify_documents(build_manifest(document_leaves(docs, without_lines)))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified")
