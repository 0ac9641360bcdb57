"""Results of clans over many replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T
from matchlens.functions.names import normalize_clan
from matchlens.operators.replay import Replays
from matchlens.session import materialize


def clan_matches(replays: Replays) -> DataFrame:
    """(demo, clan, won, rounds_won, rounds_lost) for every clan that stands on a side at a live round end.

    Clan names count without their spaces, and an empty name is no clan. The winner of the last decided
    round counts as the winner of the match. A clan on both sides wins and loses every decided round.
    """
    winner = F.col("winner")
    sides = F.explode(F.array(
        F.struct(F.col("ct_clan").alias("clan"), (winner == CT).alias("own"), (winner == T).alias("other")),
        F.struct(F.col("t_clan").alias("clan"), (winner == T).alias("own"), (winner == CT).alias("other")),
    )).alias("s")
    results = replays.round_ends.select("demo", sides).select("demo", normalize_clan(F.col("s.clan")).alias("clan"), "s.own", "s.other")
    played = results.where(F.col("clan") != "").groupBy("demo", "clan").agg(
        F.count_if("own").alias("rounds_won"), F.count_if("other").alias("rounds_lost"))
    last = replays.first_last_winner().select("demo", normalize_clan(F.col("last_round_winner")).alias("last"))
    return played.join(last, "demo").select("demo", "clan", (F.col("clan") == F.col("last")).alias("won"), "rounds_won", "rounds_lost")


def clan_standings(replays: Replays) -> DataFrame:
    """League table: matches played and won, rounds won and lost per clan."""
    return clan_matches(replays).groupBy("clan").agg(
        F.count("*").alias("matches"), F.count_if("won").alias("matches_won"),
        F.sum("rounds_won").alias("rounds_won"), F.sum("rounds_lost").alias("rounds_lost"))


def match_form(replays: Replays) -> DataFrame:
    """Per match and clan: how many matches the clan had played and won when this one began.

    The same figures are given for the match's map, and for matches against the clans that it meets here.
    Only matches that had ended before count, so nothing looks ahead. Matches run from a demo's first to
    its last event. A map without a name, or a demo without header, is no map.
    """
    times = replays.raw_events.groupBy("demo").agg(F.min("ts").alias("began"), F.max("ts").alias("ended"))
    maps = replays.headers.select("demo", F.lower("map").alias("map")).where(F.col("map") != "")
    played = materialize(clan_matches(replays).select("demo", "clan", F.col("won").cast("long").alias("won")).join(times, "demo").join(
        maps, "demo", "left"), "clan-matches")

    def before(keys: list[str], names: tuple[str, str]) -> DataFrame:
        """Running counts of ended matches, read where a match begins."""
        rows = played.where(F.col(keys[-1]).isNotNull())
        ends = rows.select(*keys, F.unix_micros("ended").alias("at"), F.lit(1).alias("n"), "won", F.lit(None).cast("string").alias("demo"))
        begins = rows.select(*keys, F.unix_micros("began").alias("at"), F.lit(0).alias("n"), F.lit(0).alias("won"), "demo")
        earlier = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
        counted = ends.union(begins).select("demo", "clan", *[F.sum(c).over(earlier).alias(name) for c, name in zip(("n", "won"), names)])
        return counted.where(F.col("demo").isNotNull())

    clans = played.select("demo", F.col("clan").alias("other"))
    meetings = played.join(clans, "demo").where(F.col("clan") != F.col("other"))
    past = meetings.select("clan", "other", F.col("demo").alias("past_demo"), F.col("ended").alias("past_end"), F.col("won").alias("past_won"))
    # A match against several clans of this one counts once.
    met = meetings.join(past, ["clan", "other"]).where(F.col("past_end") < F.col("began")).select("demo", "clan", "past_demo", "past_won").distinct()
    met = met.groupBy("demo", "clan").agg(F.count("*").alias("met_before"), F.sum("past_won").alias("beat_before"))
    figures = ("matches_before", "won_before", "map_matches_before", "map_won_before", "met_before", "beat_before")
    joined = played.select("demo", "clan").join(before(["clan"], figures[:2]), ["demo", "clan"], "left").join(
        before(["clan", "map"], figures[2:4]), ["demo", "clan"], "left").join(met, ["demo", "clan"], "left")
    return joined.select("demo", "clan", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in figures])
