"""Jobs over raw record files: typed loading, quarantine, and merging into the collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.positions import format_position
from matchlens.session import materialize, new_output_path
from matchlens.sources.collection import parse_collection
from matchlens.sources.record_files import KINDS, checked_lines, read_files, rejected_lines
from matchlens.sources.tables import read_table

# Stored collection field of each loaded column whose name differs from the
# column name with underscores removed.
STORED_NAMES = {
    "killer_pos": "killerposition", "weapon": "killerweapon", "victim_id": "killedid", "victim_pos": "killedposition",
}


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_files")


def load_files(spark: SparkSession, folder: str, kind: str, out: str | None = None) -> DataFrame:
    """Typed records of one kind from the raw files, written to ``out`` and read back.

    Rejected lines are written beside them under ``quarantine``.
    """
    out = out or new_output_path(spark, f"{kind}-records")
    checked = checked_lines(_files(spark, folder), kind)
    checked.write.mode("overwrite").parquet(f"{out}/_checked")
    staged = spark.read.parquet(f"{out}/_checked")
    fields = [n for n, _ in KINDS[kind][2]]
    staged.where(F.col("reason").isNull()).select(*fields).write.mode("overwrite").parquet(f"{out}/records")
    staged.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return spark.read.parquet(f"{out}/records")


def load_kill_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return load_files(spark, folder, "kill", out)


def load_round_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return load_files(spark, folder, "round", out)


def load_match_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return load_files(spark, folder, "match", out)


def quarantined_record_lines(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """Every rejected line of the raw files with its reason; ``lines`` as :func:`checked_documents` gives them."""
    return rejected_lines(_files(spark, folder), lines)


def _as_documents(records: DataFrame, kind: str) -> DataFrame:
    """Loaded records as collection documents: stored field names, positions as text."""
    fields = KINDS[kind][2]
    cols = []
    for name, t in fields:
        stored = STORED_NAMES.get(name, name.replace("_", ""))
        value = format_position(F.col(name)) if t == "position" else F.col(name)
        cols.append(value.alias(stored))
    return records.select(
        "path", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason",
        F.col("demo").alias("_demo"), F.col("_doc").alias("doc_id"), F.to_json(F.struct(*cols)).alias("body"),
    )


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the raw files, parsed once and written: a document, or a rejected line with its reason."""
    files = _files(spark, folder)
    doc = F.substring(F.sha2(F.concat_ws("#", F.col("path"), F.col("line_no").cast("string")), 256), 1, 24)
    lines = [_as_documents(checked_lines(files, kind).withColumn("_doc", doc), kind) for kind in KINDS]
    return materialize(reduce(DataFrame.unionByName, lines), "checked-documents")


def merge_records_into_collection(spark: SparkSession, folder: str, out: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Replace every reloaded demo's documents with its newly loaded records, then summarise.

    A demo with at least one valid loaded row loses all its old documents; other
    demos keep theirs. New document ids derive from file path and line number, so
    rerunning the merge with the same files writes the same collection. ``lines`` are those of
    :func:`checked_documents`, if a caller has them already.
    """
    out = out or new_output_path(spark, "merged-collection")
    lines = checked_documents(spark, folder) if lines is None else lines
    loaded = lines.where(F.col("reason").isNull())
    existing = read_table(spark, folder, "event_docs")
    keyed = parse_collection(existing).select("doc_id", "demo")
    reloaded = loaded.select(F.col("_demo").alias("demo")).distinct()
    kept_ids = keyed.join(reloaded, "demo", "left_anti").select("doc_id")
    kept = existing.join(kept_ids, "doc_id", "left_semi").select("doc_id", "body")
    merged = kept.unionByName(loaded.select("doc_id", "body"))
    merged.write.mode("overwrite").parquet(f"{out}/event_docs")
    written = parse_collection(spark.read.parquet(f"{out}/event_docs"))
    return written.groupBy("demo", "event").agg(F.count("*").alias("records"))


def distinct_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files that loading reads: one per file name."""
    return read_files(_files(spark, folder))
