"""Jobs that publish records: CSV exports, the tagged collection, and (incremental) extraction."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.analyses import weapon_kills as rank_weapons
from matchlens.operators.replay import Replays
from matchlens.plans.replays import replays
from matchlens.session import new_output_path
from matchlens.sources.collection import KILL, MATCH, ROUND, read_event_collection, write_documents
from matchlens.sources.exports import record_lines, write_per_demo
from matchlens.sources.files import committed_children
from matchlens.sources.tables import read_table

# Columns of the tagged collection, in order.
COLLECTION_COLUMNS = (
    "event", "demo", "seq", "map", "killer_id", "killer_pos", "weapon", "headshot", "penetrated", "victim_id",
    "victim_pos", "round_number", "ct_score", "t_score", "ct_survivors", "t_survivors", "ct_start_money",
    "t_start_money", "ct_equip_value", "t_equip_value", "ct_saved", "t_saved", "ct_walk", "t_walk", "ct_kills",
    "t_kills", "ct_deaths", "t_deaths", "ct_assists", "t_assists", "plants", "defuses", "top_fragger_id",
    "top_fragger_kills", "winning_faction", "ct_equipment", "t_equipment", "end_time", "client_name",
    "network_protocol", "protocol", "signon_length", "playback_time", "first_round_winner", "last_round_winner",
)
SUMMARY_COLUMNS = ("demo", "kill_records", "round_records", "match_records")


def _export(spark: SparkSession, records: DataFrame, kind: str, suffix: str, out: str | None) -> DataFrame:
    """Write one CSV file per demo and return the written lines.

    The lines are first saved as a table in the shared work folder, which cuts
    the extraction lineage: the file writer and the caller both read that table.
    """
    out = out or new_output_path(spark, f"{kind}-csv")
    table = f"{out}/_lines"
    record_lines(records, kind).write.mode("overwrite").parquet(table)
    lines = spark.read.parquet(table)
    write_per_demo(spark, lines, f"{out}/files", suffix, order="seq" if "seq" in lines.columns else None)
    return lines.select("demo", "line")


def export_kills_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _export(spark, replays(spark, folder).extract_kills(), "kill", "_killEvents.csv", out)


def export_rounds_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _export(spark, replays(spark, folder).round_results(), "round", "_roundResults.csv", out)


def export_matches_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _export(spark, replays(spark, folder).match_results(), "match", "_matchResults.csv", out)


def tagged_collection(kills: DataFrame, rounds: DataFrame, matches: DataFrame) -> DataFrame:
    """Kill, round and match records in one table tagged by ``event``; duplicates are kept."""
    tagged = (
        kills.withColumn("event", F.lit(KILL))
        .unionByName(rounds.withColumn("event", F.lit(ROUND)), allowMissingColumns=True)
        .unionByName(matches.withColumn("event", F.lit(MATCH)), allowMissingColumns=True)
    )
    return tagged.select(*COLLECTION_COLUMNS)


def write_collection(spark: SparkSession, collection: DataFrame, path: str) -> DataFrame:
    """Write the tagged collection partitioned by event and return it read back in column order."""
    collection.write.mode("overwrite").partitionBy("event").parquet(path)
    return spark.read.parquet(path).select(*COLLECTION_COLUMNS)


def build_event_collection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    r = replays(spark, folder)
    out = out or new_output_path(spark, "collection")
    return write_collection(spark, tagged_collection(r.extract_kills(), r.round_results(), r.match_results()), out)


def _write_records(spark: SparkSession, r: Replays, out: str) -> None:
    """Write kill, round and match tables and the tagged collection of ``r`` under ``out``."""
    events = r.events.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        r.extract_kills().write.mode("overwrite").parquet(f"{out}/kills")
        r.round_results().write.mode("overwrite").parquet(f"{out}/rounds")
        r.match_results().write.mode("overwrite").parquet(f"{out}/matches")
    finally:
        events.unpersist()
    kills, rounds, matches = (spark.read.parquet(f"{out}/{t}") for t in ("kills", "rounds", "matches"))
    tagged_collection(kills, rounds, matches).write.mode("overwrite").partitionBy("event").parquet(f"{out}/collection")


def _summary(demos: DataFrame, kills: DataFrame, rounds: DataFrame, matches: DataFrame) -> DataFrame:
    counts = (
        kills.select("demo", F.lit(1).alias("k"), F.lit(0).alias("r"), F.lit(0).alias("m"))
        .unionByName(rounds.select("demo", F.lit(0).alias("k"), F.lit(1).alias("r"), F.lit(0).alias("m")))
        .unionByName(matches.select("demo", F.lit(0).alias("k"), F.lit(0).alias("r"), F.lit(1).alias("m")))
        .groupBy("demo").agg(F.sum("k").alias("kill_records"), F.sum("r").alias("round_records"), F.sum("m").alias("match_records"))
    )
    zero = F.lit(0).cast("bigint")
    return demos.join(counts, "demo", "left").select(
        "demo", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in SUMMARY_COLUMNS[1:]]
    )


def _all_demos(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_table(spark, folder, "demo_headers").select("demo")
        .unionByName(read_table(spark, folder, "game_events").select("demo")).distinct()
    )


def extract_replays(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole extraction: write record tables and the tagged collection, return per-demo counts.

    Output under ``out`` is overwritten, so rerunning on the same input rewrites
    the same records.
    """
    out = out or new_output_path(spark, "extraction")
    _write_records(spark, replays(spark, folder), out)
    tables = [spark.read.parquet(f"{out}/{t}") for t in ("kills", "rounds", "matches")]
    return _summary(_all_demos(spark, folder), *tables)


def extract_new_demos(spark: SparkSession, folder: str, out: str | None = None, max_demos: int | None = None) -> DataFrame:
    """Extract only demos not yet done, in runs that can stop and resume.

    Each run writes its records under ``runs/<run id>`` and then its demo list
    under ``done/<run id>``; a run counts only once that list is committed. A run
    stopped before its commit leaves records nobody reads, and its demos are taken
    again by the next run, so no demo is lost or counted twice. ``max_demos``
    bounds the demos per run; records of all committed runs together form the
    record tables.
    """
    out = out or new_output_path(spark, "incremental-extraction")
    done_paths = committed_children(spark, f"{out}/done")
    demos = _all_demos(spark, folder)
    pending = demos
    if done_paths:
        pending = demos.join(spark.read.parquet(*done_paths).select("demo"), "demo", "left_anti")
    if max_demos is not None:
        pending = pending.orderBy("demo").limit(max_demos)
    run = uuid.uuid4().hex[:12]
    batch = f"{out}/runs/{run}/_demos"
    pending.write.mode("overwrite").parquet(batch)
    chosen = spark.read.parquet(batch)
    if chosen.limit(1).count() > 0:
        def only(t: str) -> DataFrame:
            return read_table(spark, folder, t).join(chosen, "demo", "left_semi")

        _write_records(spark, Replays(only("game_events"), only("player_states"), only("demo_headers")), f"{out}/runs/{run}")
        chosen.write.mode("overwrite").parquet(f"{out}/done/{run}")
    return extracted_summary(spark, out)


def extracted_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per-demo record counts over every committed run of an incremental extraction."""
    done_paths = committed_children(spark, f"{out}/done")
    if not done_paths:
        return spark.createDataFrame([], "demo string, kill_records bigint, round_records bigint, match_records bigint")
    runs = [p.replace("/done/", "/runs/") for p in done_paths]
    demos = spark.read.parquet(*done_paths).select("demo")
    tables = [spark.read.parquet(*[f"{r}/{t}" for r in runs]) for t in ("kills", "rounds", "matches")]
    return _summary(demos, *tables)


def save_weapon_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the weapon ranking as JSON documents ``{Weapon, NumberOfKills}`` and read them back."""
    out = out or new_output_path(spark, "weapon-documents")
    ranking = rank_weapons(read_event_collection(spark, folder)).select(
        F.col("weapon").alias("Weapon"), F.col("kills").alias("NumberOfKills")
    )
    write_documents(ranking, out)
    return spark.read.schema("Weapon string, NumberOfKills bigint").json(out)
