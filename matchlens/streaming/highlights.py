"""Highlights while matches are played: one player killing several opponents within seconds.

The stream keeps the kills of each player and demo as keyed state. New kills can lengthen a highlight or
join two, also when they arrive late, so a player's highlights in a demo are reported anew whenever they
change, and the newest report counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchlens.functions.economy import CT, T
from matchlens.operators.replay import KILL
from matchlens.sources.files import committed_children

REPORTS = "demo string, player_id long, started timestamp, ended timestamp, kills long"


def highlight_reports(events: DataFrame, gap_seconds: float = 10, min_kills: int = 3) -> DataFrame:
    """All highlights so far of every (demo, player) whose kills changed.

    A highlight is a longest run of at least ``min_kills`` kills of the other side, each at most
    ``gap_seconds`` after the one before. Repeats of a demo's ``seq`` count once; bots have none.
    """
    gap = round(gap_seconds * 1e6)

    def report(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # One row per kill: its seq and its time in microseconds.
        known = np.frombuffer(state.get[0], "<i8").reshape(-1, 2) if state.exists else np.zeros((0, 2), "<i8")
        kills = np.unique(np.concatenate([known, *[b[["seq", "at"]].to_numpy("<i8") for b in batches]]), axis=0)
        if len(kills) == len(known):
            return
        state.update((kills.tobytes(),))
        times = np.sort(kills[:, 1])
        first = np.flatnonzero(np.append(True, np.diff(times) > gap))
        last = np.append(first[1:], len(times)) - 1
        long = last - first + 1 >= min_kills
        if long.any():
            yield pd.DataFrame({"demo": key[0], "player_id": key[1], "started": times[first[long]], "ended": times[last[long]],
                                "kills": (last - first + 1)[long]})

    killer, victim = F.col("killer_side"), F.col("victim_side")
    kills = events.where((F.col("kind") == KILL) & (F.col("killer_id") != 0) & (((killer == CT) & (victim == T)) | ((killer == T) & (victim == CT))))
    found = kills.select("demo", F.col("killer_id").alias("player_id"), "seq", F.unix_micros("ts").alias("at")).groupBy(
        "demo", "player_id").applyInPandasWithState(
            report, "demo string, player_id long, started long, ended long, kills long", "kills binary", "append", GroupStateTimeout.NoTimeout)
    return found.withColumns({c: F.timestamp_micros(c) for c in ("started", "ended")})


class HighlightReports:
    """The reports of each micro-batch under ``out``; a batch that is repeated after a stop replaces its own."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out

    def add(self, reports: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's reports."""
        reports.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.out}/reports/{batch_id:09d}")

    def latest(self) -> DataFrame:
        """The highlights of every player's newest report."""
        finished = committed_children(self.spark, f"{self.out}/reports")
        if not finished:
            return self.spark.createDataFrame([], REPORTS)
        reports = self.spark.read.schema(f"{REPORTS}, batch int").parquet(*finished)
        newest = F.max("batch").over(Window.partitionBy("demo", "player_id"))
        return reports.withColumn("newest", newest).where(F.col("batch") == F.col("newest")).drop("batch", "newest")
