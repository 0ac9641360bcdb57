"""A Merkle manifest of a table: one root digest for all rows, and for each row the proof that it belongs to it.

Every row is a leaf. The leaves of a group, in order, form a tree in which up to ``RUN`` neighbours
make one node; the groups' roots form one more tree. ``build_manifest`` works through the trees by
time-forward processing: a node's digest is a message to its parent, and messages are delivered in
the order of the nodes they go to. The queue that holds them is Spark's exchange, which keeps them on
disk and sorts them by the receiving node, so no tree has to fit in memory. One delivery covers
``BAND`` levels, and tasks hold one block of ``RUN ** BAND`` nodes at a time. When the root is known,
the same sweep runs backwards: each node passes the upper end of the proof on to its children.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from matchlens.session import materialize

#: Nodes that make one parent.
RUN = 3
#: Levels of a tree that one exchange covers.
BAND = 6
BLOCK = RUN**BAND

_NODE = "tree string, idx long, size long, digest string"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values as lowercase hex; each is written as its length in UTF-8 bytes, a colon and itself, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the manifest's if the row was changed."""

    def parent(digest: Column, level: Column) -> Column:
        sides = F.split(level, ",")
        return F.sha2(F.concat(sides[0], digest, sides[1]).cast("binary"), 256)

    levels = F.filter(F.split(proof, ";"), lambda level: level != "")
    return F.aggregate(levels, leaf, parent)


def proof_digests(proof: Column) -> Column:
    """All digests of a proof in its order, one after the other."""
    return F.translate(proof, ",;", "")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with the columns ``subroot`` (of the row's group), ``root`` and ``proof``.

    ``leaf`` holds each row's digest. Leaves are ordered by ``order`` inside their group, and groups by
    their value as UTF-8 bytes; nulls go first, and rows that tie go by their digest, so repeated rows
    give the same tree on every run. A group of one row has its leaf as subroot. An empty table gives
    an empty result. A proof lists, from the leaf up, the other nodes of each run: those before the
    node, a comma, those after it, and a semicolon. ``rows`` may have any further columns, but for
    ``subroot``, ``root`` and ``proof``, which are replaced.
    """
    kept = rows.drop("subroot", "root", "proof")
    # A null group becomes '', which sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = kept.select(F.struct(*kept.columns).alias("item"), tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"))
    # Sorting over all tasks reads its input twice; rows should not be hashed twice for it.
    in_groups = _sweep_up(_number(materialize(leaves, "leaves")))
    subroots = in_groups[-1].select("digest", F.col("tree").alias("item"), F.col("tree").alias("place"), F.lit("").alias("tree"))
    over_groups = _sweep_up(_number(subroots))
    root = over_groups[-1]
    proofs = _sweep_down(over_groups, root.select("tree", "idx", F.lit("").alias("proof")))
    starts = proofs.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("idx"), "proof")
    proved = _sweep_down(in_groups, starts)
    # One row per group, and one row in all.
    tops = in_groups[-1].select("tree", F.col("digest").alias("subroot")).join(root.select(F.col("digest").alias("root")), how="cross")
    return proved.join(tops, "tree").select("item.*", "subroot", "root", "proof")


def _number(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their place ``idx`` in their tree and the tree's ``size``, written as a table.

    Rows are sorted over all tasks, so a large tree is spread; only row counts per task and tree are
    added up.
    """
    order = ["tree", "place", "digest"]
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes").withColumn("part", F.shiftright("at", 33))
    counts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("tree", "part", F.sum("n").over(whole).alias("size"),
                            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    return placed.join(offsets, ["tree", "part"]).select("tree", (F.col("at") + F.col("offset")).alias("idx"), "size", "digest", "item")


def _block() -> Column:
    return F.expr(f"idx div {BLOCK}")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A block's nodes, level by level, up to the one that stands for the block; ``size`` is the whole tree's."""
    levels = [digests]
    while size > 1 and len(levels) <= BAND:
        below = levels[-1]
        runs = ("".join(below[i : i + RUN]) for i in range(0, len(below), RUN))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
        size = -(-size // RUN)
    return levels


def _sweep_up(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, those ``BAND`` levels above them, and so on up to one node per tree."""

    def stand_in(block: pa.Table) -> pa.Table:
        block = block.sort_by("idx")
        size = block["size"][0].as_py()
        top = _levels(block["digest"].to_pylist(), size)[-1]
        return pa.table({"tree": block["tree"][:1], "idx": [block["idx"][0].as_py() // BLOCK], "size": [-(-size // BLOCK)], "digest": top})

    bands, largest = [nodes], None
    while largest is None or largest > 1:
        blocks = bands[-1].select("tree", "idx", "size", "digest").groupBy("tree", _block())
        bands.append(materialize(blocks.applyInArrow(stand_in, _NODE), "tree-nodes"))
        largest = bands[-1].agg(F.max("size")).first()[0] or 0
    return bands


def _sweep_down(bands: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The proofs of the lowest band's nodes, from those of the highest."""

    def deliver(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("idx")
        levels = _levels(block["digest"].to_pylist(), block["size"][0].as_py())
        # From the top down, so that the nodes of a run share what is above them.
        proofs = above["proof"].to_pylist()
        for level in reversed(levels[:-1]):
            starts = [i - i % RUN for i in range(len(level))]
            proofs = ["".join(level[s:i]) + "," + "".join(level[i + 1 : s + RUN]) + ";" + proofs[i // RUN] for i, s in enumerate(starts)]
        return block.drop_columns(["size", "digest"]).append_column("proof", pa.array(proofs, pa.string()))

    for i, band in enumerate(reversed(bands[:-1])):
        if i:
            proofs = materialize(proofs, "node-proofs")
        schema = StructType(band.drop("size", "digest").schema.fields).add("proof", StringType())
        proofs = band.groupBy("tree", _block()).cogroup(proofs.groupBy("tree", "idx")).applyInArrow(deliver, schema)
    return proofs
