"""Aggregate analyses over the typed record collection.

Each function takes the output of :func:`matchlens.sources.collection.parse_collection`
(or any DataFrame with the same stored field names) and returns a small result.
All of them are partial/final hash aggregates: the collection is never grouped
whole, so a map or weapon holding a large share of the documents does not
concentrate work in one task beyond its partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T, economy_class, economy_class_legacy
from matchlens.functions.names import normalize_map
from matchlens.sources.collection import KILL, MATCH, ROUND, records


def order_by_count(df: DataFrame, count: str, key: str) -> DataFrame:
    """Sort a whole result by ``count`` descending, ties by ``key``."""
    return df.orderBy(F.desc(count), F.asc_nulls_first(key))


def weapon_kills(collection: DataFrame) -> DataFrame:
    """Kills per weapon, most first. A missing weapon forms one null row."""
    counted = records(collection, KILL).groupBy(F.col("killerweapon").alias("weapon")).agg(F.count("*").alias("kills"))
    return order_by_count(counted, "kills", "weapon")


def weapon_headshot_rate(collection: DataFrame) -> DataFrame:
    """Kills, headshots and headshot share per weapon."""
    counted = records(collection, KILL).groupBy(F.col("killerweapon").alias("weapon")).agg(
        F.count("*").alias("kills"), F.count_if(F.col("headshot")).alias("headshots")
    )
    return counted.withColumn("headshot_pct", F.col("headshots") * 100.0 / F.col("kills"))


def _side_shares(grouped: DataFrame) -> DataFrame:
    total = F.col("ct_wins") + F.col("t_wins")
    return grouped.select(
        "map", "ct_wins", "t_wins",
        (F.col("ct_wins") * 100.0 / total).alias("ct_pct"),
        (F.col("t_wins") * 100.0 / total).alias("t_pct"),
    ).orderBy("map")


def side_balance(collection: DataFrame, legacy: bool = False) -> DataFrame:
    """Share of rounds each side wins per lower-cased map.

    Draws are dropped. With ``legacy`` every round counts and any result other
    than a Terrorist win is a CT win.
    """
    rounds = records(collection, ROUND)
    winner = F.col("winningfaction")
    if legacy:
        t_win = F.coalesce(winner == T, F.lit(False))
        ct_win = ~t_win
    else:
        rounds = rounds.where(winner.isin(CT, T))
        ct_win, t_win = winner == CT, winner == T
    grouped = rounds.groupBy(normalize_map(F.col("map")).alias("map")).agg(
        F.count_if(ct_win).alias("ct_wins"), F.count_if(t_win).alias("t_wins")
    )
    return _side_shares(grouped)


def round_economy_class(collection: DataFrame, gap: int = 3500, legacy: bool = False) -> DataFrame:
    """Each round's economy class (see :mod:`matchlens.functions.economy`)."""
    classify = economy_class_legacy if legacy else economy_class
    return records(collection, ROUND).select(
        "doc_id", classify(F.col("winningfaction"), F.col("ctequipvalue"), F.col("tequipvalue"), gap).alias("outcome")
    )


def economy_outcomes(collection: DataFrame, gap: int = 3500, legacy: bool = False) -> DataFrame:
    """Rounds per economy class; classes with no rounds have no row."""
    return (
        round_economy_class(collection, gap, legacy)
        .where(F.col("outcome").isNotNull())
        .groupBy("outcome")
        .agg(F.count("*").alias("rounds"))
    )


def _first_last(collection: DataFrame, legacy: bool) -> DataFrame:
    matches = records(collection, MATCH)
    first, last = F.col("firstroundwinner"), F.col("lastroundwinner")
    if legacy:
        first, last = F.coalesce(first, F.lit("")), F.coalesce(last, F.lit(""))
    else:
        matches = matches.where((first != "") & (last != ""))
    return matches.select((first == last).alias("converted"))


def first_round_outcomes(collection: DataFrame, legacy: bool = False) -> DataFrame:
    """Matches counted by whether the first round's winner also won the last decided round.

    Matches with a missing or empty name are dropped; ``legacy`` keeps them, so two
    empty names count as converted.
    """
    return _first_last(collection, legacy).groupBy("converted").agg(F.count("*").alias("matches"))


def first_round_conversion(collection: DataFrame, legacy: bool = False) -> DataFrame:
    """One row: matches, converted, and the converted share in percent (null with no matches)."""
    return (
        _first_last(collection, legacy)
        .agg(F.count("*").alias("matches"), F.count_if("converted").alias("converted"))
        .select("matches", "converted", F.try_divide(F.col("converted") * 100.0, F.col("matches")).alias("pct"))
    )


def played_rounds(rounds: DataFrame, walk: Column, min_walk: float = 5000) -> DataFrame:
    """Drop warm-up rounds and blank maps: keep walks strictly above ``min_walk``."""
    return rounds.where((walk > min_walk) & (F.col("map") != ""))


def walk_stats(collection: DataFrame, min_walk: float = 5000, legacy: bool = False) -> DataFrame:
    """Minimum, mean and maximum T-side walk per lower-cased map over played rounds.

    With ``legacy`` every document kind forms a map group, and a group with no
    qualifying value keeps a row of nulls.
    """
    walk = F.col("twalk")
    if legacy:
        docs = collection.where(F.col("map").isNotNull() & (F.col("map") != ""))
        qualifying = F.when(walk > min_walk, walk)
        return docs.groupBy(normalize_map(F.col("map")).alias("map")).agg(
            F.min(qualifying).alias("min_walk"), F.avg(qualifying).alias("avg_walk"), F.max(qualifying).alias("max_walk")
        )
    rounds = played_rounds(records(collection, ROUND), walk, min_walk)
    return rounds.groupBy(normalize_map(F.col("map")).alias("map")).agg(
        F.min(walk).alias("min_walk"), F.avg(walk).alias("avg_walk"), F.max(walk).alias("max_walk")
    )


def side_walk_stats(collection: DataFrame, min_walk: float = 5000) -> DataFrame:
    """Walk per lower-cased map and side over played rounds."""
    rounds = records(collection, ROUND).where(F.col("map") != "")
    sides = rounds.select(
        normalize_map(F.col("map")).alias("map"),
        F.explode(F.array(
            F.struct(F.lit(CT).alias("side"), F.col("ctwalk").alias("walk")),
            F.struct(F.lit(T).alias("side"), F.col("twalk").alias("walk")),
        )).alias("s"),
    ).select("map", "s.side", "s.walk").where(F.col("walk") > min_walk)
    return sides.groupBy("map", "side").agg(
        F.count("*").alias("rounds"), F.min("walk").alias("min_walk"),
        F.avg("walk").alias("avg_walk"), F.max("walk").alias("max_walk"),
    )


def walk_quantiles(collection: DataFrame, min_walk: float = 5000, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the T-side walk per map over played rounds.

    ``percentile_approx`` keeps a mergeable sketch per map, so no map's values are
    gathered in one place; each quartile is one of the map's values with rank
    error at most ``1 / accuracy`` of its count.
    """
    walk = F.col("twalk")
    rounds = played_rounds(records(collection, ROUND), walk, min_walk)
    q = F.percentile_approx(walk, [0.25, 0.5, 0.75], accuracy)
    return rounds.groupBy(normalize_map(F.col("map")).alias("map")).agg(
        F.count("*").alias("rounds"), q.alias("_q")
    ).select("map", "rounds", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def coerce_walk(collection: DataFrame) -> DataFrame:
    """The T-side walk of each round record as a double; non-numbers are null."""
    return records(collection, ROUND).select("doc_id", "twalk")


def top_fragger_leaderboard(collection: DataFrame) -> DataFrame:
    """Players ranked by the number of rounds they finished as top fragger."""
    rounds = records(collection, ROUND).where(
        F.col("topfraggerid").isNotNull() & (F.col("topfraggerid") != 0) & (F.col("topfraggerkills") > 0)
    )
    board = rounds.groupBy(F.col("topfraggerid").alias("player_id")).agg(
        F.count("*").alias("rounds_topped"),
        F.sum(F.col("topfraggerkills").cast("bigint")).alias("kills"),
        F.max("topfraggerkills").alias("best"),
    )
    return board.orderBy(F.desc("rounds_topped"), "player_id")


def distinct_players_per_map(collection: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Kills and the approximate number of distinct players (bots excluded) per map.

    Killer and victim ids go into HyperLogLog sketches that merge across
    partitions, so the count needs no shuffle of ids.
    """
    kills = records(collection, KILL)
    killer = F.when(F.col("killerid") != 0, F.col("killerid"))
    victim = F.when(F.col("killedid") != 0, F.col("killedid"))
    grouped = kills.groupBy(normalize_map(F.col("map")).alias("map")).agg(
        F.count("*").alias("kills"),
        F.hll_sketch_agg(killer, lg_config_k).alias("_a"),
        F.hll_sketch_agg(victim, lg_config_k).alias("_b"),
    )
    return grouped.select("map", "kills", F.hll_sketch_estimate(F.hll_union("_a", "_b")).alias("players"))
