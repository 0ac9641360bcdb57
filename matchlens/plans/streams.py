"""Streaming jobs: the replay event table is read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.session import new_output_path
from matchlens.sources.files import is_directory
from matchlens.sources.tables import read_table
from matchlens.streaming.highlights import HighlightReports, highlight_reports
from matchlens.streaming.rounds import RoundStream
from matchlens.streaming.weapons import WeaponTotals, fresh_weapon_kills


def _event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None):
    """The event table as a file stream: a table folder is watched whole; a single
    file is watched in its folder through a file-name filter."""
    path = f"{folder.rstrip('/')}/game_events.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path), schema
    return reader.option("pathGlobFilter", "game_events.parquet").parquet(folder), schema


def stream_round_results(spark: SparkSession, folder: str, out: str | None = None,
                         max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Run the round-record stream over the event files until drained, then return every round emitted.

    Set ``ended`` to false if more files will follow: demos received in part then wait for the next run.

    Restarting with the same ``out`` resumes from its checkpoint: finished batches
    are not read again, and a batch cut short is replayed over its own staging.
    """
    out = out or new_output_path(spark, "round-stream")
    events, schema = _event_stream(spark, folder, max_files_per_trigger)
    rounds = RoundStream(spark, read_table(spark, folder, "player_states"), read_table(spark, folder, "demo_headers"),
                         out)
    query = (events.writeStream.foreachBatch(rounds.handle).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if ended:
        rounds.flush()
    return rounds.result(schema)


def stream_weapon_kills(spark: SparkSession, folder: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep kills per weapon up to date as event files arrive; returns the counts once drained.

    Restarting with the same ``out`` goes on from its checkpoint.
    """
    out = out or new_output_path(spark, "weapon-stream")
    events, _ = _event_stream(spark, folder, max_files_per_trigger)
    totals = WeaponTotals(spark, out)
    query = (fresh_weapon_kills(events).writeStream.outputMode("append").foreachBatch(totals.add)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return totals.latest()


def stream_highlights(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None,
                      gap_seconds: float = 10, min_kills: int = 3) -> DataFrame:
    """Report series of quick kills as event files arrive; returns those that stand once drained.

    Restarting with the same ``out`` goes on from its checkpoint.
    """
    out = out or new_output_path(spark, "highlight-stream")
    events, _ = _event_stream(spark, folder, max_files_per_trigger)
    reports = HighlightReports(spark, out)
    query = (highlight_reports(events, gap_seconds, min_kills).writeStream.outputMode("append").foreachBatch(reports.add)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return reports.latest()
