"""A running count of kills per weapon over the replay event stream.

Kills can be delivered twice, at any distance in time, so the stream remembers which it has counted. Its
state is one set of ``seq`` values per demo and stretch of it, packed into a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchlens.operators.replay import KILL
from matchlens.sources.files import committed_children

#: Bits of ``seq`` inside one stretch; a demo of any length is spread over several states.
STRETCH_BITS = 24

COUNTS = "weapon string, kills long"


def new_kills(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count the kills of one stretch that were not seen before, and remember them.

    The state holds the sorted places of all kills inside the stretch, as 32-bit integers.
    """
    seen = np.frombuffer(state.get[0], "<u4") if state.exists else np.zeros(0, "<u4")
    rows = pd.concat(batches).drop_duplicates("place")
    fresh = rows[~np.isin(rows["place"], seen)]
    if len(fresh):
        state.update((np.sort(np.append(seen, fresh["place"].astype("<u4"))).astype("<u4").tobytes(),))
        yield fresh.groupby("weapon").size().rename("kills").reset_index()


def fresh_weapon_kills(events: DataFrame) -> DataFrame:
    """(weapon, kills) rows that add up to the kills per weapon; repeats of a demo's ``seq`` add nothing.

    Only kills with a killer, a victim and a weapon count.
    """
    kills = events.where(
        (F.col("kind") == KILL) & F.col("killer_id").isNotNull() & F.col("victim_id").isNotNull() & F.col("weapon").isNotNull())
    placed = kills.select("demo", F.shiftright("seq", STRETCH_BITS).alias("stretch"),
                          F.col("seq").bitwiseAND((1 << STRETCH_BITS) - 1).alias("place"), "weapon")
    return placed.groupBy("demo", "stretch").applyInPandasWithState(new_kills, COUNTS, "seen binary", "append", GroupStateTimeout.NoTimeout)


class WeaponTotals:
    """Totals per weapon under ``out``, one table per micro-batch, each made from the one before.

    A batch that is repeated after a stop writes the same table again.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out

    def _table(self, batch_id: int) -> str:
        return f"{self.out}/totals/{batch_id:09d}"

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's new kills to the totals."""
        if batch_id:
            fresh = fresh.union(self.spark.read.schema(COUNTS).parquet(self._table(batch_id - 1)))
        fresh.groupBy("weapon").agg(F.sum("kills").alias("kills")).coalesce(1).write.mode("overwrite").parquet(self._table(batch_id))

    def latest(self) -> DataFrame:
        """The totals after the last finished batch."""
        finished = committed_children(self.spark, f"{self.out}/totals")
        if not finished:
            return self.spark.createDataFrame([], COUNTS)
        return self.spark.read.schema(COUNTS).parquet(max(finished))
