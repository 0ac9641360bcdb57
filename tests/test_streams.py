"""Streams equal their batch jobs across micro-batch splits and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from matchlens.plans import replays, streams
from matchlens.plans.streams import stream_round_results, stream_weapon_kills
from tests.conftest import folder, rows_of


def split_tables(spark, source: str, parts: int) -> tuple[str, list[str]]:
    """A folder whose event table is ``parts`` files in their stored order (late rows stay last)."""
    target = tempfile.mkdtemp(prefix="matchlens-stream-")
    events = spark.read.parquet(f"{source}/game_events.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = events.count()
    chunks = []
    for k in range(parts):
        chunk = tempfile.mkdtemp(prefix="chunk-") + "/rows"
        lo, hi = k * n // parts, (k + 1) * n // parts
        ranked = events.withColumn("_r", F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("_i")))
        ranked.where((F.col("_r") > lo) & (F.col("_r") <= hi)).drop("_i", "_r").coalesce(1).write.parquet(chunk)
        chunks.append(next(f"{chunk}/{x}" for x in os.listdir(chunk) if x.endswith(".parquet")))
    for t in ("player_states", "demo_headers"):
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{target}/{t}.parquet")
    os.makedirs(f"{target}/game_events.parquet")
    return target, chunks


def add_chunk(target: str, chunk: str, k: int) -> None:
    os.link(chunk, f"{target}/game_events.parquet/part-{k:05d}.parquet")


def test_round_stream_equals_batch_across_batches_and_restart(spark):
    source = folder("sf0.01")
    target, chunks = split_tables(spark, source, 4)
    out = tempfile.mkdtemp(prefix="round-stream-")
    add_chunk(target, chunks[0], 0)
    add_chunk(target, chunks[1], 1)
    # First run sees half of the files, one file per micro-batch; it then stops.
    partial = stream_round_results(spark, target, out=out, max_files_per_trigger=1, ended=False)
    first = rows_of(partial)
    received = spark.read.parquet(*chunks[:2])
    assert {r[0] for r in first} <= {r["demo"] for r in received.where("kind = 'demo_end'").collect()}
    add_chunk(target, chunks[2], 2)
    add_chunk(target, chunks[3], 3)
    final = stream_round_results(spark, target, out=out, max_files_per_trigger=1)
    want = sorted(rows_of(replays.round_results(spark, source)), key=repr)
    got = rows_of(final)
    assert len(got) == len(set(got))
    assert len(first) <= len(got)
    assert sorted(got, key=repr) == want
    # The written rounds themselves hold no earlier version of a demo.
    assert spark.read.parquet(f"{out}/rounds").where("seq is not null").count() == len(want)


def test_weapon_stream_equals_batch_after_restart(spark):
    source = folder("odd")
    target, chunks = split_tables(spark, source, 3)
    out = tempfile.mkdtemp(prefix="weapon-stream-")
    add_chunk(target, chunks[0], 0)
    stream_weapon_kills(spark, target, out=out, max_files_per_trigger=1)
    add_chunk(target, chunks[1], 1)
    add_chunk(target, chunks[2], 2)
    # Everything once more: repeats count once however late they come.
    add_chunk(target, chunks[0], 3)
    got = sorted(rows_of(stream_weapon_kills(spark, target, out=out, max_files_per_trigger=1)), key=repr)
    events = spark.read.parquet(f"{source}/game_events.parquet").where(
        (F.col("kind") == "player_killed") & F.col("killer_id").isNotNull() & F.col("victim_id").isNotNull() & F.col("weapon").isNotNull()
    ).dropDuplicates(["demo", "seq"])
    want = sorted(rows_of(events.groupBy("weapon").agg(F.count("*").alias("kills"))), key=repr)
    assert got == want


def test_round_stream_on_whole_table(spark):
    source = folder("odd")
    got = sorted(rows_of(streams.stream_round_results(spark, source)), key=repr)
    assert got == sorted(rows_of(replays.round_results(spark, source)), key=repr)


def test_highlights_across_batches_and_restart(spark):
    source = folder("odd")
    target, chunks = split_tables(spark, source, 3)
    out = tempfile.mkdtemp(prefix="highlight-stream-")
    add_chunk(target, chunks[2], 0)
    streams.stream_highlights(spark, target, out=out, max_files_per_trigger=1)
    for k, chunk in enumerate((chunks[0], chunks[1], chunks[2]), 1):
        add_chunk(target, chunk, k)
    got = [tuple(r) for r in streams.stream_highlights(spark, target, out=out, max_files_per_trigger=1).collect()]
    times = {}
    for e in spark.read.parquet(f"{source}/game_events.parquet").where("kind = 'player_killed'").dropDuplicates(["demo", "seq"]).collect():
        if e["killer_id"] and {e["killer_side"], e["victim_side"]} == {"CounterTerrorist", "Terrorist"}:
            times.setdefault((e["demo"], e["killer_id"]), []).append(e["ts"])
    want = []
    for key, own in times.items():
        runs = []
        for ts in sorted(own):
            if runs and (ts - runs[-1][-1]).total_seconds() <= 10:
                runs[-1].append(ts)
            else:
                runs.append([ts])
        want += [(*key, run[0], run[-1], len(run)) for run in runs if len(run) >= 3]
    assert sorted(got) == sorted(want) != []
