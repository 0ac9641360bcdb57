"""Records that were loaded into the collection more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.positions import parse_position
from matchlens.sources.collection import KILL, MATCH, ROUND

#: Fields whose form can differ between two loads of one demo.
UNSTEADY = ("twalk", "killedposition")


def distinct_records(collection: DataFrame) -> DataFrame:
    """(doc_id, event, demo) of the documents to keep: one per record.

    Documents stand for the same record if they agree in every field but ``twalk`` and
    ``killedposition``, nulls included. Of a round, one with a numeric walk is kept if there is any. Of
    kills, one is kept for each readable position, as one shot can kill several bots; if no position is
    readable, one in all. Otherwise the smallest ``doc_id`` decides. Documents of other kinds are all kept.
    """
    known = F.coalesce(F.col("event").isin(KILL, ROUND, MATCH), F.lit(False))
    steady = [c for c in collection.columns if c not in ("doc_id", *UNSTEADY)]
    position = parse_position(F.col("killedposition"))
    readable = position["x"].isNotNull() & position["y"].isNotNull() & position["z"].isNotNull()
    rows = collection.select(
        F.struct(*steady, F.when(~known, F.col("doc_id")).alias("other")).alias("record"),
        F.when((F.col("event") == KILL) & readable, F.col("killedposition")).alias("position"),
        # A kill or match has no use for a walk.
        F.struct(((F.col("event") == ROUND) & F.col("twalk").isNull()).alias("no_walk"), "doc_id").alias("choice"),
    )
    # Copies collapse here, before any record's documents meet in one task.
    chosen = rows.groupBy("record", "position").agg(F.min("choice")["doc_id"].alias("doc_id"))
    any_readable = F.max(F.col("position").isNotNull()).over(Window.partitionBy("record"))
    kept = chosen.withColumn("any_readable", any_readable).where(F.col("position").isNotNull() | ~F.col("any_readable"))
    return kept.select("doc_id", "record.event", "record.demo")
