"""Jaccard join on word n-grams, and the groups that its links form.

Two documents link if their sets of n-grams have a Jaccard similarity of at least ``percent``. The
join finds every link between different sets, in these steps:

1. Documents with equal sets are one from here on, however many copies there are.
2. All n-grams get one order, rare ones first, from counts of all documents in a sketch of bounded size.
   Two sets can only link if they share an n-gram among their first ones (the prefix); most
   prefixes share none with any other document.
3. Sets that share a prefix n-gram, directly or through others, form a cluster. Only the first set of
   a run of similar sizes is linked to the others, so the work grows with the prefixes, not with pairs.
4. Each cluster is joined inside tasks, in blocks of bounded size. Length, positional and suffix
   filters drop pairs before the rest is verified, each pair once. Only each set's smallest linked
   neighbourhood leaves the task, never all pairs.

Defined results: letters A-Z count as lower case; a text of fewer words is one n-gram; null texts and
texts without words have an empty set and link to nothing; repeated rows are copies of each other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.batches import small_batches, utf8_bytes
from matchlens.llm.components import connected_components
from matchlens.llm.shingles import mix, shingle_sets
from matchlens.session import materialize

#: The sketch has one slot for so many characters of the corpus, within these powers of 2.
CHARS_OF_SLOT, LEAST_BITS, MOST_BITS, RANGE_BITS = 64, 16, 26, 16
#: Sets of a cluster that are compared in one task, twice.
BLOCK_SETS = 500


def count_sketch(documents: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the n-grams of each slot, as 8 times the binary logarithm.

    Tasks count whole partitions. Their counts are added up in groups of 32, level by level, so no
    task ever sees more than that many.
    """
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 1
    bits = min(MOST_BITS, max(LEAST_BITS, round(math.log2(max(1, chars / CHARS_OF_SLOT)))))
    n_ranges, in_range = 1 << (bits - RANGE_BITS), 1 << RANGE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = [np.zeros(0, np.int32)]
        for batch in small_batches(batches, 0):
            slots.append((shingle_sets(*utf8_bytes(batch.column(0)), n)[0] >> np.uint64(64 - bits)).astype(np.int32))
        slots = np.sort(np.concatenate(slots))
        cuts = np.searchsorted(slots, np.arange(n_ranges + 1) * in_range)
        counts = [
            zlib.compress(np.bincount(slots[a:b] - i * in_range, minlength=in_range).astype("<u4").tobytes(), 1)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        ]
        part = np.full(n_ranges, TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.arange(n_ranges)), pa.array(counts, pa.binary())], ["part", "place", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(c), "<u4") for c in table.column("counts").to_pylist())
        return pa.table(
            {"part": [table.column("part")[0].as_py() // 32], "place": [table.column("place")[0].as_py()], "counts": [zlib.compress(total.astype("<u4").tobytes(), 1)]}
        )

    schema = "part long, place long, counts binary"
    partial, parts = documents.select("text").mapInArrow(count, schema), max(2, documents.rdd.getNumPartitions())
    while parts > 1:
        partial, parts = partial.groupBy("place", F.floor(F.col("part") / 32)).applyInArrow(add, schema), -(-parts // 32)
    sketch = np.zeros((n_ranges, in_range), np.uint8)
    for row in partial.toLocalIterator():
        sketch[row.place] = np.minimum(255, np.round(8 * np.log2(1 + np.frombuffer(zlib.decompress(row.counts), "<u4"))))
    return sketch.ravel()


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Two sets that link share one of so many first n-grams."""
    return np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)


def _set_ids(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(77)))))
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def describe_sets(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, size and set_id (a hash of the set) of each document, and its prefix."""
    sketch = documents.sparkSession.sparkContext.broadcast(count_sketch(documents, n))
    bits = np.uint64(64 - int(math.log2(len(sketch.value))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            codes, first = shingle_sets(*utf8_bytes(batch.column(1)), n)
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            # owner, count and hash in one number: the hash's upper bits settle equal counts
            order = np.lexsort((codes, sketch.value[codes >> bits], owner))
            kept = np.arange(len(codes)) - first[owner] < prefix_length(sizes, percent)[owner]
            offsets = np.concatenate(([0], np.cumsum(prefix_length(sizes, percent)))).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[order][kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(_set_ids(codes, first)), prefix], ["doc_id", "size", "set_id", "prefix"]
            )

    return materialize(
        documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, size long, set_id long, prefix array<long>"), "shingle-sets"
    )


def find_clusters(described: DataFrame, percent: int) -> DataFrame:
    """(set_id, cluster) of all sets that might link to another one."""
    sets = described.filter("size > 0").dropDuplicates(["set_id"])
    by_gram = Window.partitionBy("gram").orderBy("size", "set_id")
    grams = sets.select("set_id", "size", F.explode("prefix").alias("gram"))
    # Sets of a run may link; where the size grows by more than the threshold allows, none can across.
    new_run = F.coalesce(F.lag("size").over(by_gram) * 100 < F.col("size") * percent, F.lit(True))
    runs = grams.withColumn("new_run", new_run).withColumn(
        "first", F.last(F.when(F.col("new_run"), F.col("set_id")), ignorenulls=True).over(by_gram)
    )
    edges = runs.filter("first <> set_id").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def linked_pairs(codes: list[np.ndarray], block: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets link, as a symmetric matrix; pairs within a block are left out if there are two blocks."""
    m, sizes = len(codes), np.array([len(c) for c in codes])
    owner = np.repeat(np.arange(m), sizes)
    grams, gram, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, times))] = np.arange(len(grams))
    order = np.lexsort((rank[gram], owner))
    place = np.arange(len(owner)) - np.concatenate(([0], np.cumsum(sizes)))[owner]
    shared = (times[gram[order]] > 1) & (place < prefix_length(sizes, percent)[owner])
    held, at, who = rank[gram[order]][shared], place[shared], owner[shared]
    order = np.argsort(held, kind="stable")
    held, at, who = held[order], at[order], who[order]

    need = -(-(sizes[:, None] + sizes) * percent // (100 + percent))
    open_ = sizes[:, None] * 100 >= sizes * percent
    open_ &= open_.T & ~np.eye(m, dtype=bool)
    if (block != block[:1]).any():
        open_ &= block[:, None] != block
    possible = np.zeros((m, m), bool)
    cuts = np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1], [True]))) if len(held) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a > 1:
            # The rarest shared n-gram of a pair bounds what else it can share: only what follows.
            pair, left = np.ix_(who[a:b], who[a:b]), sizes[who[a:b]] - at[a:b]
            possible[pair] |= open_[pair] & (np.minimum(left[:, None], left) >= need[pair])
            open_[pair] = False
    x, y = np.nonzero(np.triu(possible))
    spread = np.bincount(owner * 16 + (np.concatenate(codes) >> np.uint64(60)).astype(np.int64), minlength=16 * m).reshape(m, 16)
    able = np.minimum(spread[x], spread[y]).sum(axis=1) >= need[x, y]
    x, y = x[able], y[able]

    links = np.zeros((m, m), bool)
    if len(x):
        common = np.zeros((m, m), np.float32)
        column = np.cumsum(times > 1) - 1
        twice = times[gram] > 1
        own, col = owner[twice], column[gram[twice]]
        order = np.argsort(col, kind="stable")
        own, col = own[order], col[order]
        for start in range(0, int(col[-1]) + 1, 4096):
            a, b = np.searchsorted(col, [start, start + 4096])
            has = np.zeros((m, 4096), np.float32)
            has[own[a:b], col[a:b] - start] = 1
            common += has @ has.T
        able = common[x, y] >= need[x, y]
        links[x[able], y[able]] = links[y[able], x[able]] = True
    return links


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches."""
    root = np.arange(len(links))
    while True:
        near = np.minimum(root, np.where(links, root, len(root)).min(axis=1, initial=len(root)))
        near = near[near]
        if (near == root).all():
            return root
        root = near


def join_clusters(documents: DataFrame, described: DataFrame, clusters: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_id, root, n_links) of the sets that link within their cluster, for each pair of blocks."""
    sizes = clusters.groupBy("cluster").agg((F.floor((F.count(F.lit(1)) - 1) / BLOCK_SETS) + 1).alias("n_blocks"))
    blocks = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks"))
    owners = described.groupBy("set_id").agg(F.min("doc_id").alias("owner"))
    wanted = blocks.join(owners, "set_id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            codes, first = shingle_sets(*utf8_bytes(batch.column(0)), n)
            kept = np.flatnonzero(_set_ids(codes, first) == batch.column(1).to_numpy())
            sets = [codes[first[i] : first[i + 1]].tobytes() for i in kept]
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(kept)) for c in batch.columns[1:]], pa.array(sets, pa.binary())], ["set_id", "cluster", "block", "n_blocks", "codes"]
            )

    sets = (
        documents.select("doc_id", "text")
        .join(wanted, F.col("doc_id") == F.col("owner"))
        .select("text", "set_id", "cluster", "block", "n_blocks")
        .mapInArrow(collect, "set_id long, cluster long, block long, n_blocks long, codes binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    )

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        codes = table.column("codes").take(pa.array(first)).to_pylist()
        links = linked_pairs([np.frombuffer(c, np.uint64) for c in codes], table.column("block").to_numpy()[first], percent)
        n_links = links.sum(axis=1)
        own = np.flatnonzero(n_links)
        return pa.table({"set_id": ids[own], "root": ids[_roots(links)[own]], "n_links": n_links[own]})

    pair = [F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")]
    return materialize(
        sets.groupBy("cluster", *pair).applyInArrow(join, "set_id long, root long, n_links long"), "links"
    )


def group_near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """A row for each document: doc_id, n_shingles, component_id (the smallest doc_id that links reach), n_links.

    ``n_links`` counts the different sets that the document's set links to; copies are not counted.
    """
    described = describe_sets(documents, n, percent)
    links = join_clusters(documents, described, find_clusters(described, percent), n, percent)
    components = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    n_links = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets = (
        described.filter("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(n_links, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    found = sets.join(smallest, "component").select(F.col("set_id").alias("found"), "component_id", "n_links")
    return described.join(found, (F.col("set_id") == F.col("found")) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
