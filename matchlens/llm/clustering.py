"""K-means on embeddings with a vector-approximation file: most vectors are assigned from a few bits per dimension.

Each vector is stored twice: whole, and as one small cell number per dimension. For a set of centroids,
lookup tables turn a vector's cells into an interval for how much farther away each centroid is than
the one that looks nearest. If all these intervals lie above zero, the vector's cluster is known. Whole
vectors are fetched only where they don't, or where a vector changes clusters and so changes two sums.
Both tables are bucketed by row number, so fetching moves row numbers between tasks, not vectors.

All arithmetic is on integers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.session import materialize, new_output_path

#: Bits of a cell number.
BITS = 8
#: Components beyond this could give distances that don't fit a 64-bit integer.
MOST = 1 << 27
#: Vectors from which the cells' borders are taken. Borders steer the work and never the result.
BORDER_SAMPLE = 4096
#: Vectors in a bucket of a large table.
ROWS_IN_BUCKET = 250_000


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the wanted length and only finite components whose distances fit a long."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < MOST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fine, F.lit(False))


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow batch as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to all centroids."""
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


@dataclass
class Cells:
    """The middle and half the width of every cell, per dimension."""

    borders: np.ndarray
    middle: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, least: np.ndarray, most: np.ndarray) -> Cells:
        """Cells that hold about equally many values of the sample and cover the range from ``least`` to ``most``."""
        borders = np.floor(np.quantile(sample, np.arange(1, 1 << BITS) / (1 << BITS), axis=0)).astype(np.int64).T
        low = np.concatenate((least[:, None], borders), axis=1)
        high = np.maximum(low, np.concatenate((borders - 1, most[:, None]), axis=1))
        return cls(borders, (low + high) / 2, (high - low) / 2)

    def number(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of each component."""
        return np.stack([np.searchsorted(b, v, side="right") for b, v in zip(self.borders, vectors.T)], axis=1).astype(np.uint8)

    def nearest(self, cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroid that looks nearest from the cells alone, and whether it is nearest for certain."""
        dimension = np.arange(cells.shape[1])
        middle, reach = self.middle[dimension, cells], self.reach[dimension, cells]
        farther = (centroids**2).sum(1) - 2.0 * (middle @ centroids.T)
        best = farther.argmin(1)
        farther -= farther[np.arange(len(best)), best][:, None]
        for b in np.unique(best):
            rows = best == b
            farther[rows] -= 2.0 * (reach[rows] @ np.abs(centroids - centroids[b]).T)
        farther[np.arange(len(best)), best] = np.inf
        # Sums of doubles are off by far less than this.
        slack = 1e-9 * ((centroids**2).sum(1).max() + np.abs(self.middle).max(1) @ np.abs(centroids).max(0))
        return best, (farther > slack).all(1)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, dimensions: int, scale: int = 1024, seed: int = 3,
                    name: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``name``, cluster, distance, centroid) of every usable vector after ``rounds`` of k-means.

    Components count as ``floor(scale * x)``. The first centroids are the ``k`` vectors whose names,
    hashed together with ``seed``, come first; with fewer vectors there are fewer clusters. Ties go to
    the smaller cluster number. New centroids are the floors of the exact means; a centroid without
    vectors stays. Vectors that are null, have another length or hold a null, a non-finite component
    or one of ``MOST`` or more after scaling are left out; repeated rows count as vectors of their own.
    Other columns are ignored. ``distance`` is squared and ``centroid`` an array of integers.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.filter(usable(F.transform(F.col(vector), lambda x: x.cast("double") * scale), dimensions)).select(
        F.col(name).alias("name"), whole.alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("name").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.select(key.alias("key"), "vector").orderBy("key", "vector").limit(k).collect()
    if not first:
        return kept.select(F.col("name").alias(name), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("vector").alias("centroid"))
    centroids = np.array([row["vector"] for row in first], np.int64)
    file = VectorFile(kept, dimensions)
    sums, counts = file.totals(centroids)
    for left in reversed(range(rounds)):
        before, centroids = centroids, np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        if not left or (before == centroids).all():
            break
        more, joined = file.changes(before, centroids)
        sums, counts = sums + more, counts + joined
    file.drop()
    return assigned(kept, centroids).withColumnRenamed("name", name)


class VectorFile:
    """Whole vectors and their cells, in two tables bucketed by row number."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        self.spark, self.dimensions, self.tables = vectors.sparkSession, dimensions, []
        numbered = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), "vector"), "numbered-vectors")
        self.buckets = max(self.spark.sparkContext.defaultParallelism, numbered.count() // ROWS_IN_BUCKET)
        self.vectors = self._write(numbered, "vectors")
        sample = np.array([r["vector"] for r in numbered.orderBy(F.xxhash64("vector")).limit(BORDER_SAMPLE).select("vector").collect()])
        part = numbered.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.min("x"), F.max("x")).orderBy("i").collect()
        self.marks = marks = Cells.of(sample, np.array([r[1] for r in part]), np.array([r[2] for r in part]))

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = marks.number(matrix(batch.column("vector"), dimensions))
                yield pa.record_batch([batch.column("row"), pa.array([c.tobytes() for c in cells], pa.binary())], ["row", "cells"])

        self.cells = self._write(numbered.mapInArrow(number, "row long, cells binary"), "cells")

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        path = new_output_path(self.spark, kind)
        table = path.rsplit("/", 1)[1].replace("-", "_")
        rows.repartition(self.buckets, "row").write.bucketBy(self.buckets, "row").sortBy("row").option("path", path).saveAsTable(table)
        self.tables.append(table)
        return self.spark.table(table)

    def drop(self) -> None:
        """Take the two tables out of the catalog."""
        for table in self.tables:
            self.spark.sql(f"DROP TABLE {table}")

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each cluster's componentwise sum and number of vectors, from all whole vectors."""
        return self._summed(self.vectors, None, centroids)

    def changes(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What to add to the totals when the centroids change, from the vectors that may change clusters."""
        marks, dimensions = self.marks, self.dimensions

        def unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, dimensions)
                (old, sure_then), (new, sure_now) = marks.nearest(cells, before), marks.nearest(cells, after)
                yield pa.record_batch([batch.column("row").filter(pa.array(~(sure_then & sure_now & (old == new))))], ["row"])

        rows = self.cells.mapInArrow(unsettled, "row long")
        return self._summed(self.vectors.join(rows, "row"), before, after)

    def _summed(self, vectors: DataFrame, before: np.ndarray | None, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dimensions, k = self.dimensions, len(after)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((k, dimensions + 1), np.int64)
            for batch in batches:
                rows = matrix(batch.column("vector"), dimensions)
                new = squared_distances(rows, after).argmin(1)
                old = np.full(len(rows), -1) if before is None else squared_distances(rows, before).argmin(1)
                # The last component counts vectors.
                rows = np.column_stack((rows, np.ones(len(rows), np.int64)))
                for c in range(k):
                    sums[c] += rows[(new == c) & (old != c)].sum(0) - rows[(old == c) & (new != c)].sum(0)
            for c in np.flatnonzero(sums.any(1)):
                yield pa.record_batch([pa.array([c], pa.int32()), pa.array([sums[c]], pa.list_(pa.int64()))], ["cluster", "sums"])

        parts = vectors.select("vector").mapInArrow(add_up, "cluster int, sums array<long>")
        total = np.zeros((k, dimensions + 1), np.int64)
        for row in parts.select("cluster", F.posexplode("sums").alias("i", "x")).groupBy("cluster", "i").agg(F.sum("x").alias("x")).collect():
            total[row["cluster"], row["i"]] = row["x"]
        return total[:, :-1], total[:, -1]


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's cluster, exact squared distance and centroid."""
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(matrix(batch.column("vector"), dimensions), centroids)
            cluster = distances.argmin(1)
            yield pa.record_batch([batch.column("name"), cluster.astype(np.int32), distances[np.arange(len(cluster)), cluster],
                                   pa.array(list(centroids[cluster]), pa.list_(pa.int64()))], ["name", "cluster", "distance", "centroid"])

    kind = vectors.schema["name"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"name {kind}, cluster int, distance long, centroid array<long>")
