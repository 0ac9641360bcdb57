"""Equipment of round winners: per-player baskets and frequent itemsets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T
from matchlens.functions.loadouts import basket, piece_items, player_pieces
from matchlens.sources.collection import ROUND, records


def decode_loadouts(collection: DataFrame) -> DataFrame:
    """One row per (round record, side, player) with the player's weapon list."""
    rounds = records(collection, ROUND)
    sides = rounds.select(
        "doc_id",
        F.explode(F.array(
            F.struct(F.lit(CT).alias("side"), F.col("ctequipment").alias("eq")),
            F.struct(F.lit(T).alias("side"), F.col("tequipment").alias("eq")),
        )).alias("s"),
    ).where(F.col("s.eq").isNotNull())
    players = sides.select("doc_id", F.col("s.side").alias("side"), F.posexplode(player_pieces(F.col("s.eq"))).alias("player", "piece"))
    return players.select("doc_id", "side", F.col("player").cast("int").alias("player"), piece_items(F.col("piece")).alias("weapons"))


def winning_baskets(collection: DataFrame, legacy: bool = False) -> DataFrame:
    """One item basket per player of each round's winning side.

    Draws are dropped. With ``legacy`` only the first listed player of the winner
    gives a basket, and any result other than a CT win reads the T equipment.
    """
    rounds = records(collection, ROUND)
    winner = F.col("winningfaction")
    if not legacy:
        eq = F.when(winner == CT, F.col("ctequipment")).when(winner == T, F.col("tequipment"))
        won = rounds.select("doc_id", eq.alias("eq")).where(F.col("eq").isNotNull())
        players = won.select("doc_id", F.posexplode(player_pieces(F.col("eq"))).alias("player", "piece"))
        return players.select("doc_id", F.col("player").cast("int").alias("player"), basket(F.col("piece")).alias("items"))
    eq = F.when(F.coalesce(winner == CT, F.lit(False)), F.col("ctequipment")).otherwise(F.col("tequipment"))
    won = rounds.select("doc_id", eq.alias("eq")).where(F.col("eq").isNotNull())
    pieces = F.split(F.col("eq"), "END", -1)
    # Without any 'END' the whole string is the first piece; otherwise a basket
    # exists only if some piece before the trailing empty ones is left.
    keep = (F.instr(F.col("eq"), "END") == 0) | F.exists(pieces, lambda p: p != F.lit(""))
    first = F.when(F.instr(F.col("eq"), "END") == 0, F.col("eq")).otherwise(pieces[0])
    return won.where(keep).select("doc_id", F.lit(0).alias("player"), basket(first).alias("items"))


def equipment_win_rate(collection: DataFrame) -> DataFrame:
    """How often players who carry an item win the round, over both sides of every decided round.

    Players' items are those of :func:`winning_baskets`.
    """
    winner = F.col("winningfaction")
    sides = records(collection, ROUND).where(winner.isin(CT, T)).select(F.explode(F.array(
        F.struct(F.col("ctequipment").alias("eq"), (winner == CT).alias("won")),
        F.struct(F.col("tequipment").alias("eq"), (winner == T).alias("won")),
    )).alias("s")).select("s.*")
    players = sides.select("won", F.explode(player_pieces(F.col("eq"))).alias("piece"))
    items = players.select("won", F.explode(basket(F.col("piece"))).alias("item"))
    rates = items.groupBy("item").agg(F.count("*").alias("players"), F.count_if("won").alias("wins"))
    return rates.withColumn("win_pct", F.col("wins") * 100.0 / F.col("players"))


def winning_patterns(baskets: DataFrame, min_support: float = 0.1, num_partitions: int | None = None) -> DataFrame:
    """Itemsets found in at least ``ceil(min_support * baskets)`` baskets, most frequent first.

    Spark ML's parallel FP-growth counts the itemsets; ``num_partitions`` only
    spreads its work.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    sets = fp.fit(baskets.select("items")).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")).orderBy(
        F.desc("freq"), "items"
    )
