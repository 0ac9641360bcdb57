"""Round records produced continuously from the replay event stream.

Each micro-batch is staged durably, keyed by its batch id, so a replayed batch
rewrites exactly what it wrote before. A demo's rounds are emitted when its
``demo_end`` has arrived, or when the caller declares the stream ended. Rows of a
demo that arrive after its rounds were emitted (late deliveries) make the demo emit
again in that batch. The written rounds are partitioned by demo, and an emission
replaces its demos' partitions, so they never hold a round twice or one that is no
longer live.

Emitted demos are extracted by the same distributed batch plan as
:class:`matchlens.operators.replay.Replays`, reading only their own staged events
(staged events are partitioned by a hash bucket of the demo), so no demo's events
are gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.replay import ROUND_COLUMNS, Replays
from matchlens.sources.files import exists

DEMO_BUCKETS = 64


def _bucket(demo: Column) -> Column:
    return F.pmod(F.hash(demo), F.lit(DEMO_BUCKETS))


class RoundStream:
    """State and output folders of one round-record stream."""

    def __init__(self, spark: SparkSession, states: DataFrame, headers: DataFrame, out: str):
        self.spark = spark
        self.states = states
        self.headers = headers
        self.out = out

    def _read(self, name: str, before: int | None = None) -> DataFrame | None:
        path = f"{self.out}/_state/{name}"
        if not exists(self.spark, path):
            return None
        df = self.spark.read.parquet(path)
        return df if before is None else df.where(F.col("batch") < before)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch, then emit demos that ended or received rows after being emitted."""
        part = f"batch={batch_id}"
        batch.withColumn("bucket", _bucket(F.col("demo"))).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.out}/_state/events/{part}")
        batch.groupBy("demo").agg(F.count_if(F.col("kind") == "demo_end").alias("ends")).write.mode("overwrite").parquet(
            f"{self.out}/_state/arrivals/{part}")
        arrivals = self._read("arrivals", batch_id + 1)
        ended = arrivals.where(F.col("ends") > 0).select("demo").distinct()
        emitted = self._read("emitted", batch_id)
        if emitted is None:
            candidates = ended
        else:
            done = emitted.select("demo").distinct()
            touched = arrivals.where(F.col("batch") == batch_id).select("demo")
            candidates = ended.join(done, "demo", "left_anti").unionByName(touched.join(done, "demo", "left_semi"))
        self._emit(candidates, batch_id)

    def _emit(self, candidates: DataFrame, batch_id: int) -> None:
        spark = self.spark
        part = f"batch={batch_id}"
        candidates.distinct().write.mode("overwrite").parquet(f"{self.out}/_state/emitted/{part}")
        demos = spark.read.parquet(f"{self.out}/_state/emitted/{part}")
        buckets = [r["b"] for r in demos.select(_bucket(F.col("demo")).alias("b")).distinct().collect()]
        if not buckets:
            return
        events = spark.read.parquet(f"{self.out}/_state/events").where(F.col("bucket").isin(buckets))
        events = events.where(F.col("batch") <= batch_id).join(demos, "demo", "left_semi").drop("bucket", "batch")
        replay = Replays(events, self.states.join(demos, "demo", "left_semi"), self.headers.join(demos, "demo", "left_semi"))
        # A demo without rounds gets one row of nulls, so its earlier rounds are replaced too.
        rounds = demos.join(replay.round_results(), "demo", "left").withColumn("demo_file", F.col("demo"))
        rounds.repartition("demo_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "demo_file").parquet(f"{self.out}/rounds")

    def flush(self) -> None:
        """The stream has ended: emit every demo not emitted yet."""
        arrivals = self._read("arrivals")
        if arrivals is None:
            return
        last = int(arrivals.agg(F.max("batch")).collect()[0][0]) + 1
        pending = arrivals.select("demo").distinct()
        emitted = self._read("emitted", last)
        if emitted is not None:
            pending = pending.join(emitted.select("demo"), "demo", "left_anti")
        self._emit(pending, last)

    def result(self, events_schema) -> DataFrame:
        """All rounds written so far."""
        if not exists(self.spark, f"{self.out}/rounds"):
            empty = self.spark.createDataFrame([], events_schema)
            return Replays(empty, self.states.limit(0), self.headers.limit(0)).round_results()
        return self.spark.read.parquet(f"{self.out}/rounds").where(F.col("seq").isNotNull()).select(*ROUND_COLUMNS)
