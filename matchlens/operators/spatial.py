"""Where things happen: kill positions, radar pixels, density grids and k-means heat zones."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.names import normalize_map
from matchlens.functions.positions import coordinates, parse_position, radar_x, radar_y
from matchlens.sources.collection import KILL, records

CENTRE_SCHEMA = T.StructType([
    T.StructField("zone", T.IntegerType()), T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()), T.StructField("z", T.DoubleType()),
])

# Centres are compared with points in blocks of this many.
CENTRE_BLOCK = 1_000
# Largest calibration table that is broadcast; a larger one is joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def parse_kill_positions(collection: DataFrame) -> DataFrame:
    """Numeric killer and victim coordinates of every kill record."""
    kills = records(collection, KILL).select(
        "doc_id", parse_position(F.col("killerposition")).alias("k"), parse_position(F.col("killedposition")).alias("v")
    )
    return kills.select(
        "doc_id",
        F.col("k.x").alias("killer_x"), F.col("k.y").alias("killer_y"), F.col("k.z").alias("killer_z"),
        F.col("v.x").alias("victim_x"), F.col("v.y").alias("victim_y"), F.col("v.z").alias("victim_z"),
    )


def radar_pixels(collection: DataFrame, calibration: DataFrame) -> DataFrame:
    """Each kill's victim in radar pixels of its map; unknown maps give nulls.

    The calibration has one row per map; it is broadcast after its size is checked.
    """
    kills = records(collection, KILL).select(
        "doc_id", normalize_map(F.col("map")).alias("map"), parse_position(F.col("killedposition")).alias("v")
    )
    joined = kills.join(bounded_broadcast(calibration.select("map", "pos_x", "pos_y", "scale")), "map", "left")
    return joined.select(
        "doc_id", "map",
        radar_x(F.col("v.x"), F.col("pos_x"), F.col("scale")).alias("px"),
        radar_y(F.col("v.y"), F.col("pos_y"), F.col("scale")).alias("py"),
    )


def kill_density_grid(pixels: DataFrame, cell: int = 32) -> DataFrame:
    """Deaths per radar grid cell of ``cell`` pixels on each map."""
    placed = pixels.where(F.col("px").isNotNull() & F.col("py").isNotNull())
    return placed.groupBy(
        "map",
        F.floor(F.col("px") / cell).cast("bigint").alias("cell_x"),
        F.floor(F.col("py") / cell).cast("bigint").alias("cell_y"),
    ).agg(F.count("*").alias("kills"))


def victim_points(collection: DataFrame, map_name: str | None) -> DataFrame:
    """Valid victim positions of kill records, of one map (any case) or of all maps."""
    kills = records(collection, KILL)
    if map_name is not None:
        kills = kills.where(normalize_map(F.col("map")) == map_name.lower())
    pts = kills.select("doc_id", coordinates(F.col("killedposition")).alias("p"))
    return pts.where((F.size("p") == 3) & F.forall("p", lambda c: c.isNotNull())).select(
        "doc_id", *[F.get("p", i).alias(axis) for i, axis in enumerate("xyz")]
    )


def _nearest(centres: list[tuple[int, float, float, float]]):
    """Column expression: struct(dist2, zone) of the nearest centre, ties to the lower zone."""
    arr = F.array(*[
        F.struct(F.lit(float(x)).alias("cx"), F.lit(float(y)).alias("cy"), F.lit(float(z)).alias("cz"), F.lit(int(zone)).alias("zone"))
        for zone, x, y, z in centres
    ])
    dists = F.transform(arr, lambda c: F.struct(
        ((F.col("x") - c["cx"]) ** 2 + (F.col("y") - c["cy"]) ** 2 + (F.col("z") - c["cz"]) ** 2).alias("dist2"),
        c["zone"].alias("zone"),
    ))
    return F.array_min(dists)


def _assign_fitted(points: DataFrame, centres: list[tuple[int, float, float, float]]) -> DataFrame:
    """For the few centres of one fit: add ``zone`` and ``dist2``: the nearest centre of each point (x, y, z)."""
    if not centres:
        return points.where(F.lit(False)).withColumn("zone", F.lit(None).cast("int")).withColumn("dist2", F.lit(None).cast("double"))
    near = _nearest(centres)
    return points.withColumn("_n", near).withColumn("zone", F.col("_n.zone")).withColumn("dist2", F.col("_n.dist2")).drop("_n")


def assign_points(points: DataFrame, centres: DataFrame) -> DataFrame:
    """``doc_id``, ``zone`` and ``dist2``: the nearest centre of each point (doc_id, x, y, z), ties to the lower zone.

    Every block of centres is one row that goes to all tasks, so points stay where they are however many
    centres there are.
    """
    centre = F.struct(F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("z").alias("cz"), "zone")
    block = F.floor((F.row_number().over(Window.orderBy("zone")) - 1) / CENTRE_BLOCK)
    blocks = centres.select(centre.alias("centre"), block.alias("block")).groupBy("block").agg(F.collect_list("centre").alias("centres"))
    near = F.array_min(F.transform("centres", lambda c: F.struct(
        ((F.col("x") - c["cx"]) ** 2 + (F.col("y") - c["cy"]) ** 2 + (F.col("z") - c["cz"]) ** 2).alias("dist2"),
        c["zone"].alias("zone"),
    )))
    nearest = points.withColumn("near", F.lit(None).cast("struct<dist2: double, zone: int>"))
    for i in range(math.ceil(centres.count() / CENTRE_BLOCK)):
        row = F.broadcast(blocks.where(F.col("block") == i).select("centres"))
        nearest = nearest.crossJoin(row).withColumn("near", F.least("near", near)).drop("centres")
    return nearest.where(F.col("near").isNotNull()).select("doc_id", "near.zone", "near.dist2")


def assign_zones(collection: DataFrame, centres: DataFrame, map_name: str | None) -> DataFrame:
    """Each valid kill position's nearest heat-zone centre and squared distance."""
    return assign_points(victim_points(collection, map_name), centres)


def heat_zone_cost(collection: DataFrame, centres: DataFrame, map_name: str | None) -> DataFrame:
    """Within-set sum of squared errors: 0 without points, null with points but no centres."""
    pts = victim_points(collection, map_name)
    if centres.isEmpty():
        return pts.agg(F.when(F.count("*") == 0, F.lit(0.0)).alias("wssse"))
    return assign_points(pts, centres).agg(F.coalesce(F.sum("dist2"), F.lit(0.0)).alias("wssse"))


def kmeans_centres(spark: SparkSession, points: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 42,
                   tol: float = 1e-6) -> DataFrame:
    """K-means centres of points (x, y, z), numbered by ascending (x, y, z).

    After Lloyd's iterations one more assignment step recomputes each centre as the
    mean of its nearest points and drops any centre left without points, so every
    centre returned is the mean of the points nearest to it. With at most ``k`` different points,
    these are the centres.
    """
    pts = points.select("x", "y", "z").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The first rows nearly always have enough different points; only if not, all are looked at.
        few = pts.limit(100 * k).distinct().limit(k + 1).collect()
        if len(few) <= k:
            few = pts.distinct().limit(k + 1).collect()
        if len(few) <= k:
            return spark.createDataFrame([(i, *p) for i, p in enumerate(sorted(map(tuple, few)))], CENTRE_SCHEMA)
        features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
        model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features").fit(features)
        fitted = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
        means = (
            _assign_fitted(pts, fitted).groupBy("zone")
            .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z"))
            .collect()
        )
    finally:
        pts.unpersist()
    ordered = sorted((r["x"], r["y"], r["z"]) for r in means)
    return spark.createDataFrame([(i, *c) for i, c in enumerate(ordered)], CENTRE_SCHEMA)


def heat_zones(spark: SparkSession, collection: DataFrame, map_name: str | None, k: int = 10, max_iter: int = 100,
               seed: int = 42) -> DataFrame:
    """K-means centres of victim positions on one map; ``map_name=None`` clusters all maps together."""
    return kmeans_centres(spark, victim_points(collection, map_name), k, max_iter, seed)


def heat_zones_on_radar(centres: DataFrame, calibration: DataFrame, map_name: str) -> DataFrame:
    """Centres in radar pixels of ``map_name``; null without a calibration row."""
    cal = calibration.select("map", "pos_x", "pos_y", "scale")
    joined = centres.withColumn("map", F.lit(map_name.lower())).join(bounded_broadcast(cal), "map", "left")
    return joined.select(
        "zone",
        radar_x(F.col("x"), F.col("pos_x"), F.col("scale")).alias("px"),
        radar_y(F.col("y"), F.col("pos_y"), F.col("scale")).alias("py"),
    )
