"""Text reports: each result rendered as numbered lines and written as UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.names import report_value
from matchlens.operators import analyses, mining, spatial
from matchlens.plans.collection import DEFAULT_MAP, DEFAULT_MIN_SUPPORT
from matchlens.session import materialize, new_output_path
from matchlens.sources.collection import read_event_collection


def number_lines(lines: DataFrame, *order: Column | str) -> DataFrame:
    """``(line_no, line)`` numbered from 1 in ``order``.

    Reports are bounded by their key domains (weapons, maps, outcomes, centres,
    itemsets above a support), so numbering them in one ordered window is cheap.
    """
    w = Window.orderBy(*order)
    return lines.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def write_report(lines: DataFrame, path: str) -> None:
    """Write the lines in order as a UTF-8 text report."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)


def _publish(spark: SparkSession, lines: DataFrame, name: str, out: str | None) -> DataFrame:
    # Written once, as the text and the caller both read the lines.
    lines = materialize(lines, f"{name}-lines")
    write_report(lines, out or new_output_path(spark, name))
    return lines


def weapon_kills_lines(collection: DataFrame) -> DataFrame:
    ranked = analyses.weapon_kills(collection)
    lines = ranked.select("weapon", "kills", F.concat(report_value(F.col("weapon")), F.lit(": "), report_value(F.col("kills"))).alias("line"))
    return number_lines(lines, F.desc("kills"), F.asc_nulls_first("weapon"))


def side_balance_lines(collection: DataFrame) -> DataFrame:
    sides = analyses.side_balance(collection)
    line = F.concat(report_value(F.col("map")), F.lit(": CT = "), report_value(F.col("ct_pct")), F.lit(", T = "), report_value(F.col("t_pct")))
    return number_lines(sides.select("map", line.alias("line")), "map")


def economy_lines(collection: DataFrame) -> DataFrame:
    counts = analyses.economy_outcomes(collection)
    return number_lines(counts.select("outcome", F.concat(F.col("outcome"), F.lit(": "), report_value(F.col("rounds"))).alias("line")), "outcome")


def first_round_lines(collection: DataFrame) -> DataFrame:
    """Converted and not-converted counts when above 0, then the percentage ('NaN' with no matches)."""
    conv = analyses.first_round_conversion(collection)
    won = "# of matches in which team that won first round won also the match: "
    lost = "# of matches in which team that won first round didn't win the match: "
    pct = "% of who won first round won also the match: "
    entries = F.array(
        F.struct(F.lit(1).alias("k"), F.when(F.col("converted") > 0, F.concat(F.lit(won), F.col("converted").cast("string"))).alias("line")),
        F.struct(F.lit(2).alias("k"), F.when(F.col("matches") - F.col("converted") > 0,
                                             F.concat(F.lit(lost), (F.col("matches") - F.col("converted")).cast("string"))).alias("line")),
        F.struct(F.lit(3).alias("k"), F.concat(F.lit(pct), F.coalesce(F.col("pct").cast("string"), F.lit("NaN"))).alias("line")),
    )
    rows = conv.select(F.explode(entries).alias("e")).select("e.k", "e.line").where(F.col("line").isNotNull())
    return number_lines(rows, "k")


def walk_lines(collection: DataFrame) -> DataFrame:
    stats = analyses.walk_stats(collection)
    line = F.concat(report_value(F.col("map")), F.lit(": "), report_value(F.col("min_walk")), F.lit("  "),
                    report_value(F.col("avg_walk")), F.lit("  "), report_value(F.col("max_walk")))
    return number_lines(stats.select("map", line.alias("line")), "map")


def heat_zone_lines(spark: SparkSession, collection: DataFrame, map_name: str) -> DataFrame:
    centres = spatial.heat_zones(spark, collection, map_name)
    cost = spatial.heat_zone_cost(collection, centres, map_name)
    head = spark.createDataFrame([(0, 0, "Cluster centers:")], "g int, k int, line string")
    body = centres.select(F.lit(1).alias("g"), F.col("zone").alias("k"), F.concat(
        F.lit(" ["), report_value(F.col("x")), F.lit(","), report_value(F.col("y")), F.lit(","), report_value(F.col("z")), F.lit("]")
    ).alias("line"))
    tail = cost.select(F.lit(2).alias("g"), F.lit(0).alias("k"),
                       F.concat(F.lit("Within Set Sum of Squared Errors = "), report_value(F.col("wssse"))).alias("line"))
    return number_lines(head.unionByName(body).unionByName(tail), "g", "k")


def pattern_lines(collection: DataFrame, min_support: float, num_partitions: int | None) -> DataFrame:
    sets = mining.winning_patterns(mining.winning_baskets(collection), min_support, num_partitions)
    line = F.concat(F.lit("["), F.array_join("items", ","), F.lit("]:  "), F.col("freq").cast("string"))
    return number_lines(sets.select("items", "freq", line.alias("line")), F.desc("freq"), "items")


def weapon_kills_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _publish(spark, weapon_kills_lines(read_event_collection(spark, folder)), "weapon-kills-report", out)


def side_balance_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _publish(spark, side_balance_lines(read_event_collection(spark, folder)), "side-balance-report", out)


def economy_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _publish(spark, economy_lines(read_event_collection(spark, folder)), "economy-report", out)


def first_round_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _publish(spark, first_round_lines(read_event_collection(spark, folder)), "first-round-report", out)


def walk_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _publish(spark, walk_lines(read_event_collection(spark, folder)), "walk-report", out)


def heat_zone_report(spark: SparkSession, folder: str, map_name: str = DEFAULT_MAP, out: str | None = None) -> DataFrame:
    return _publish(spark, heat_zone_lines(spark, read_event_collection(spark, folder), map_name), "heat-zone-report", out)


def pattern_report(spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT,
                   num_partitions: int | None = None, out: str | None = None) -> DataFrame:
    lines = pattern_lines(read_event_collection(spark, folder), min_support, num_partitions)
    return _publish(spark, lines, "pattern-report", out)
