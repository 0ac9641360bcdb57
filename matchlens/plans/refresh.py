"""The whole renewal: load new record files, clean the collection, and write every analysis anew."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.names import normalize_map
from matchlens.operators import analyses, mining, spatial
from matchlens.plans.collection import DEFAULT_MIN_SUPPORT, write_clean_collection
from matchlens.plans.records import checked_documents, merge_records_into_collection, quarantined_record_lines
from matchlens.session import materialize, new_output_path
from matchlens.sources.collection import KILL, read_event_collection, records

#: Each analysis and the column that names what a row is about.
ANALYSES = {
    "weapon_kills": (analyses.weapon_kills, "weapon"),
    "side_balance": (analyses.side_balance, "map"),
    "economy_outcomes": (analyses.economy_outcomes, "outcome"),
    "first_round_conversion": (analyses.first_round_conversion, None),
    "walk_stats": (analyses.walk_stats, "map"),
}


def refresh_analyses(spark: SparkSession, folder: str, out: str | None = None, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """(analysis, item, measure, value): every number of the analyses over the merged, cleaned collection.

    Under ``out`` go the rejected record lines (``quarantine``), the collection (``event_docs.parquet``),
    a table per analysis (``analyses/<name>``), ``heat_zones`` of each map and frequent ``patterns``.
    """
    out = out or new_output_path(spark, "refresh")
    lines = checked_documents(spark, folder)
    quarantined_record_lines(spark, folder, lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    merge_records_into_collection(spark, folder, f"{out}/merged", lines)
    write_clean_collection(spark.read.parquet(f"{out}/merged/event_docs"), out)
    # Every analysis reads the typed columns, so bodies are parsed once.
    collection = materialize(read_event_collection(spark, out), "typed-collection")
    numbers = None
    for name, (analysis, item) in ANALYSES.items():
        analysis(collection).write.mode("overwrite").parquet(f"{out}/analyses/{name}")
        result = spark.read.parquet(f"{out}/analyses/{name}")
        measures = [F.col(c).cast("double").alias(c) for c in result.columns if c != item]
        named = result.select(F.lit(name).alias("analysis"), (F.col(item) if item else F.lit("")).alias("item"), *measures)
        rows = named.unpivot(["analysis", "item"], named.columns[2:], "measure", "value")
        numbers = rows if numbers is None else numbers.unionByName(rows)
    mining.winning_patterns(mining.winning_baskets(collection), min_support).write.mode("overwrite").parquet(f"{out}/patterns")
    _write_heat_zones(spark, collection, f"{out}/heat_zones")
    return numbers


def _write_heat_zones(spark: SparkSession, collection: DataFrame, path: str) -> None:
    """One model per map that is played; there are as many maps as the game has."""
    name = normalize_map(F.col("map"))
    # Each model reads the kills' places, not the whole collection. They wait on disk, as memory is for the fits.
    kills = records(collection, KILL).select("doc_id", "event", "map", "killedposition").persist(StorageLevel.DISK_ONLY)
    try:
        maps = [r["map"] for r in kills.where(name != "").select(name.alias("map")).distinct().orderBy("map").collect()]
        for mode, map_name in zip(["overwrite", *["append"] * len(maps)], maps):
            spatial.heat_zones(spark, kills, map_name).withColumn("map", F.lit(map_name)).write.mode(mode).parquet(path)
    finally:
        kills.unpersist()
