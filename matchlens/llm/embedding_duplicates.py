"""Similar embeddings by an exact metric range join.

Vectors of length one lie within a known distance of each other exactly if their cosine is high enough.
Pivots divide the vectors into cells, each vector belonging to its nearest pivot. The triangle
inequality tells which cells of lower number a vector can have partners in; it visits those as a guest,
and every cell is joined on its own. So each pair meets exactly once and none is missed.

A cell has two parts. Its core, all vectors within half the distance of the pivot, needs no comparing:
they are all linked. Pivots therefore include the middles of dense groups, and a group of very many
near copies costs no more than its size. Parts with many vectors are cut into blocks, and tasks compare
two blocks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import connected_components
from matchlens.session import materialize

#: Most vectors in a block; two blocks are in a task at once.
BLOCK = 8192
#: Most pivots, dense middles aside. Cells of larger tables have more blocks instead.
MOST_PIVOTS = 1024
#: Vectors from which pivots are taken. They steer the work and never the result.
PIVOT_SAMPLE = 4096
#: Share of the sample that makes a group of near copies dense.
DENSE = 0.01
#: Rounding errors of distances stay below this.
SLACK = 1e-6


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """The vectors of an Arrow batch, all of one length, as rows of length one."""
    if not len(vectors):
        return np.zeros((0, 1))
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Dividing by the largest component first keeps squares of extreme values finite.
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def choose_pivots(sample: np.ndarray, cells: int, cosine: float) -> np.ndarray:
    """The middles of dense groups of the sample, then as many other vectors as there are to be cells."""
    near = sample @ sample.T >= cosine if len(sample) else np.zeros((0, 0), bool)
    middles, free = [], np.ones(len(sample), bool)
    while free.any():
        sizes = np.where(free, (near & free).sum(1), 0)
        densest = sizes.argmax()
        if sizes[densest] < max(3, DENSE * len(sample)):
            break
        group = near[densest] & free
        middle = sample[group].sum(0)
        middles.append(middle / np.linalg.norm(middle))
        free &= ~group
    return np.array(middles + list(sample[free][:cells]))


def group_similar_vectors(vectors: DataFrame, cosine: float = 0.95, name: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``name``, n_links, component_id, kept) of every row.

    ``n_links`` counts the other rows whose vectors have a cosine of at least ``cosine`` (above 0) with this
    one's; ``component_id`` is the smallest name that can be reached through links, and ``kept`` marks the
    row that has it. Repeated rows count as vectors of their own, so both are linked and, having the same
    name, both kept or not. Vectors that are null, zero or hold a null or non-finite component link with
    nothing, and neither do those whose length isn't the most frequent one. Other columns are ignored.
    """
    x = F.col("vector")
    number = F.transform(x, lambda c: F.coalesce(c.cast("double"), F.lit(math.nan)))
    finite = F.forall(number, lambda c: F.abs(c) < math.inf) & F.exists(number, lambda c: c != 0)
    rows = vectors.select(F.monotonically_increasing_id().alias("node"), F.col(name).alias("name"), F.col(vector).alias("vector"))
    rows = materialize(rows.withColumn("length", F.when(finite, F.size(x))), "vectors")
    common = rows.filter("length is not null").groupBy("length").count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return rows.select(F.col("name").alias(name), F.lit(0).cast("long").alias("n_links"), F.col("name").alias("component_id"), F.lit(True).alias("kept"))
    usable = rows.filter(F.col("length") == common["length"]).select("node", "vector")
    sample = usable.orderBy(F.xxhash64("vector", "node")).limit(PIVOT_SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    pivots = choose_pivots(unit_vectors(sample), min(MOST_PIVOTS, math.ceil(common["count"] / BLOCK)), cosine)
    cores, links = _join_cells(usable, pivots, cosine)
    groups = connected_components(links.filter("leader <> root").select(F.col("leader").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = rows.select("node", "name").join(cores, "node", "left").join(counts, "node", "left").withColumn("leader", F.coalesce("leader", "node"))
    known = known.join(groups.withColumnRenamed("node", "leader"), "leader", "left").withColumn("component", F.coalesce("component", "leader"))
    known = materialize(known.select("name", "component", (F.coalesce("inside", F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links")), "linked")
    firsts = known.groupBy("component").agg(F.min("name").alias("component_id"))
    return known.join(firsts, "component").select(F.col("name").alias(name), "n_links", "component_id", F.expr("name <=> component_id").alias("kept"))


def _join_cells(vectors: DataFrame, pivots: np.ndarray, cosine: float) -> tuple[DataFrame, DataFrame]:
    """The vectors in cores (node, leader, inside), and what comparing found (node, links, leader, root).

    The first vector of a core is its leader and stands for it in ``root``; any other vector leads itself.
    """
    distance = math.sqrt(2 - 2 * cosine)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def visits(batches: Iterator[pa.RecordBatch], whole: bool = False) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            alike = unit_vectors(batch.column("vector")) @ pivots.T
            apart = np.sqrt(np.maximum(0, 2 - 2 * alike))
            row, own = np.arange(len(alike)), alike.argmax(1)
            home = 2 * own + (apart[row, own] > distance / 2 - SLACK)
            # A cell ends half-way between its pivot and the next; is that within reach?
            reached = alike[row, own][:, None] - alike <= distance * between[own] + SLACK
            core = reached & (apart <= 1.5 * distance + SLACK)
            goes = np.stack((core, reached), axis=2).reshape(len(row), -1) & (np.arange(2 * len(pivots)) < home[:, None])
            guest, cell = np.nonzero(goes)
            take = pa.array(np.concatenate((row, guest)))
            columns = [batch.column("node").take(take), pa.array(np.concatenate((home, home[guest]))), pa.array(np.concatenate((home, cell)))]
            if whole:
                columns.append(batch.column("vector").take(take))
            yield pa.record_batch(columns, ["node", "home", "cell", "vector"][: len(columns)])

    columns = "node long, home long, cell long"
    places = materialize(vectors.mapInArrow(visits, columns), "cell-visits")
    visitors = vectors.mapInArrow(lambda batches: visits(batches, whole=True), f"{columns}, vector {vectors.schema['vector'].dataType.simpleString()}")
    at_home = F.col("home") == F.col("cell")
    # At most two rows per pivot.
    cells = places.groupBy("cell").agg(
        F.min(F.when(at_home, F.col("node"))).alias("first"), F.count_if(at_home).alias("homes"), F.count_if(~at_home).alias("guests"))
    cells = F.broadcast(materialize(cells.filter("homes > 0"), "cells"))
    leaders = cells.filter("cell % 2 = 0").select(F.col("cell").alias("home"), F.col("first").alias("leader"), (F.col("homes") - 1).alias("inside"))
    cores = places.filter(at_home).join(leaders, "home").select("node", "leader", "inside")

    blocks = F.ceil(F.col("homes") / BLOCK)
    guest_blocks = F.ceil(F.col("guests") / BLOCK)
    hashed = F.xxhash64("node")
    own = F.when(at_home, F.pmod(hashed, blocks)).otherwise(blocks + F.pmod(hashed, F.greatest(guest_blocks, F.lit(1))))
    # Guests meet the vectors at home; these also meet each other, but not in a core.
    meets = F.filter(F.sequence(F.lit(0).cast("long"), blocks + guest_blocks - 1),
                     lambda other: F.when(~at_home, other < blocks).otherwise((F.col("cell") % 2 == 1) | (other >= blocks)))
    sent = visitors.join(cells, "cell").join(leaders, "home", "left").select(
        "node", F.coalesce("leader", "node").alias("leader"), "vector", "cell", own.alias("own"), F.explode(meets).alias("other"))
    sent = sent.select("node", "leader", "vector", "cell", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(block: pa.Table) -> pa.Table:
        rows, leader, side = unit_vectors(block["vector"].combine_chunks()), block["leader"].to_numpy(), block["own"].to_numpy()
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        links, (leaders, group) = np.zeros(len(rows), np.int64), np.unique(leader, return_inverse=True)
        parent = np.arange(len(leaders))
        for start in range(0, len(left), 256):
            some = left[start : start + 256]
            near = rows[some] @ rows[right].T >= cosine
            if low == high:
                near[np.arange(len(some)), np.arange(start, start + len(some))] = False
            else:
                links[right] += near.sum(0)
            links[some] += near.sum(1)
            a, b = np.nonzero(near & (parent[group[some]][:, None] != parent[group[right]]))
            _unite(parent, parent[group[some[a]]], parent[group[right[b]]])
        found = np.flatnonzero(links)
        return pa.table({"node": block["node"].take(pa.array(found)), "links": links[found], "leader": leader[found], "root": leaders[parent[group[found]]]})

    found = sent.groupBy("cell", "low", "high").applyInArrow(compare, "node long, links long, leader long, root long")
    return cores, materialize(found, "links")


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups ``a[i]`` and ``b[i]`` for every i; afterwards ``parent`` holds each group's smallest member."""

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for x, y in np.unique(np.stack((a, b), axis=1), axis=0):
        x, y = top(x), top(y)
        parent[max(x, y)] = min(x, y)
    while (parent[parent] != parent).any():
        parent[:] = parent[parent]
