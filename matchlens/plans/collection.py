"""Jobs over the record collection (``event_docs``) and the map calibration."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import analyses, duplicates, mining, spatial
from matchlens.session import materialize, new_output_path
from matchlens.sources import collection as docs
from matchlens.sources.tables import read_table

# Map used by the heat-zone jobs when none is given.
DEFAULT_MAP = "de_dust2"
# Support used by the pattern jobs when none is given.
DEFAULT_MIN_SUPPORT = 0.1


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return docs.read_event_collection(spark, folder)


def weapon_kills(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.weapon_kills(_docs(spark, folder))


def weapon_headshot_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.weapon_headshot_rate(_docs(spark, folder))


def side_balance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.side_balance(_docs(spark, folder))


def side_balance_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.side_balance(_docs(spark, folder), legacy=True)


def economy_outcomes(spark: SparkSession, folder: str, gap: int = 3500) -> DataFrame:
    return analyses.economy_outcomes(_docs(spark, folder), gap)


def economy_outcomes_legacy(spark: SparkSession, folder: str, gap: int = 3500) -> DataFrame:
    return analyses.economy_outcomes(_docs(spark, folder), gap, legacy=True)


def round_economy_class(spark: SparkSession, folder: str, gap: int = 3500) -> DataFrame:
    return analyses.round_economy_class(_docs(spark, folder), gap)


def first_round_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.first_round_outcomes(_docs(spark, folder))


def first_round_outcomes_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.first_round_outcomes(_docs(spark, folder), legacy=True)


def first_round_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.first_round_conversion(_docs(spark, folder))


def first_round_conversion_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.first_round_conversion(_docs(spark, folder), legacy=True)


def walk_stats(spark: SparkSession, folder: str, min_walk: float = 5000) -> DataFrame:
    return analyses.walk_stats(_docs(spark, folder), min_walk)


def walk_stats_legacy(spark: SparkSession, folder: str, min_walk: float = 5000) -> DataFrame:
    return analyses.walk_stats(_docs(spark, folder), min_walk, legacy=True)


def side_walk_stats(spark: SparkSession, folder: str, min_walk: float = 5000) -> DataFrame:
    return analyses.side_walk_stats(_docs(spark, folder), min_walk)


def walk_quantiles(spark: SparkSession, folder: str, min_walk: float = 5000) -> DataFrame:
    return analyses.walk_quantiles(_docs(spark, folder), min_walk)


def coerce_walk(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.coerce_walk(_docs(spark, folder))


def top_fragger_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_fragger_leaderboard(_docs(spark, folder))


def distinct_players_per_map(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.distinct_players_per_map(_docs(spark, folder))


def parse_kill_positions(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.parse_kill_positions(_docs(spark, folder))


def radar_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.radar_pixels(_docs(spark, folder), read_table(spark, folder, "map_calibration"))


def kill_density_grid(spark: SparkSession, folder: str, cell: int = 32) -> DataFrame:
    return spatial.kill_density_grid(radar_pixels(spark, folder), cell)


def heat_zones(spark: SparkSession, folder: str, map_name: str = DEFAULT_MAP, k: int = 10, max_iter: int = 100) -> DataFrame:
    return spatial.heat_zones(spark, _docs(spark, folder), map_name, k, max_iter)


def heat_zones_legacy(spark: SparkSession, folder: str, map_name: str = DEFAULT_MAP, k: int = 10, max_iter: int = 100) -> DataFrame:
    """All maps clustered together; ``map_name`` is accepted and has no effect."""
    return spatial.heat_zones(spark, _docs(spark, folder), None, k, max_iter)


def assign_zones(spark: SparkSession, folder: str, map_name: str = DEFAULT_MAP, centres: DataFrame | None = None) -> DataFrame:
    """Nearest centre per kill of ``map_name``; centres default to that map's heat zones."""
    docs = _docs(spark, folder)
    if centres is None:
        centres = spatial.heat_zones(spark, docs, map_name)
    return spatial.assign_zones(docs, centres, map_name)


def heat_zone_cost(spark: SparkSession, folder: str, map_name: str = DEFAULT_MAP, centres: DataFrame | None = None) -> DataFrame:
    """Squared distance of the kills of ``map_name`` to their centres, which default to that map's heat zones."""
    docs = _docs(spark, folder)
    if centres is not None:
        return spatial.heat_zone_cost(docs, centres, map_name)
    # Spark reads these points wherever their plan comes up, so the model and its cost parse them once.
    points = spatial.victim_points(docs, map_name).persist(StorageLevel.DISK_ONLY)
    try:
        centres = spatial.heat_zones(spark, docs, map_name)
        cost = spatial.heat_zone_cost(docs, centres, map_name).first()["wssse"]
    finally:
        points.unpersist()
    return spark.createDataFrame([(cost,)], "wssse double")


def heat_zones_on_radar(spark: SparkSession, folder: str, map_name: str = DEFAULT_MAP, centres: DataFrame | None = None) -> DataFrame:
    if centres is None:
        centres = spatial.heat_zones(spark, _docs(spark, folder), map_name)
    return spatial.heat_zones_on_radar(centres, read_table(spark, folder, "map_calibration"), map_name)


def decode_loadouts(spark: SparkSession, folder: str) -> DataFrame:
    return mining.decode_loadouts(_docs(spark, folder))


def winning_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return mining.winning_baskets(_docs(spark, folder))


def winning_baskets_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return mining.winning_baskets(_docs(spark, folder), legacy=True)


def equipment_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rounds won by the players who carried each item."""
    return mining.equipment_win_rate(_docs(spark, folder))


def winning_patterns(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT,
                     num_partitions: int | None = None) -> DataFrame:
    return mining.winning_patterns(mining.winning_baskets(_docs(spark, folder)), min_support, num_partitions)


def winning_patterns_legacy(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT,
                            num_partitions: int | None = None) -> DataFrame:
    return mining.winning_patterns(mining.winning_baskets(_docs(spark, folder), legacy=True), min_support, num_partitions)


def read_event_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The whole record collection as one typed table."""
    return _docs(spark, folder)


def deduplicate_collection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the collection of records that were loaded twice and return what is kept (see :func:`write_clean_collection`)."""
    return write_clean_collection(read_table(spark, folder, "event_docs"), out or new_output_path(spark, "clean-collection"))


def write_clean_collection(documents: DataFrame, out: str) -> DataFrame:
    """Write one document per record and return (doc_id, event, demo) of each.

    They go to ``out/event_docs.parquet`` with their bodies unchanged, so ``out`` can be read like any
    folder of tables; the other documents go to ``out/removed_docs.parquet``.
    """
    kept = materialize(duplicates.distinct_records(docs.parse_collection(documents)), "kept-records")
    documents.join(kept, "doc_id", "left_semi").write.mode("overwrite").parquet(f"{out}/event_docs.parquet")
    documents.join(kept, "doc_id", "left_anti").write.mode("overwrite").parquet(f"{out}/removed_docs.parquet")
    return kept
