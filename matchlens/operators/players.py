"""Ratings of players from live replay events."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T
from matchlens.operators.replay import KILL, PLANT, Replays
from matchlens.session import materialize

#: Earlier steps from which the next one is extrapolated.
MEMORY = 5


def player_kast(replays: Replays, trade_seconds: float = 5) -> DataFrame:
    """Per player: rounds played, and those with a kill or assist, survival, or a trade.

    A player is traded if the one who killed them dies within ``trade_seconds`` to a member of their
    side. Only kills of the other side count. A round's kills are those since its round start.
    """
    ends = replays.round_ends.select("demo", "epoch", F.col("seq").alias("end_seq"))
    kills = replays.unique((KILL,)).where(F.col("killer_side") != F.col("victim_side")).select(
        "demo", "seq", "ts", "killer_id", "victim_id", "assister_id", "killer_side", "victim_side")
    hits = materialize(
        replays.live(kills).join(ends, ["demo", "epoch"]).where(F.col("seq") < F.col("end_seq")).drop("segment", "round_index", "target"),
        "round-hits")
    round_key = ["demo", "end_seq"]
    revenge = hits.select(*round_key, F.col("victim_id").alias("killer_id"), F.col("killer_side").alias("victim_side"),
                          F.col("seq").alias("later_seq"), F.col("ts").alias("later_ts"))
    in_time = F.col("later_ts") <= F.col("ts") + F.make_dt_interval(secs=F.lit(trade_seconds))
    traded = hits.join(revenge, [*round_key, "killer_id", "victim_side"]).where((F.col("later_seq") > F.col("seq")) & in_time)
    credited = hits.select(*round_key, F.explode(F.array("killer_id", "assister_id")).alias("player_id")).union(
        traded.select(*round_key, "victim_id")).distinct().withColumn("credited", F.lit(True))
    present = replays.raw_states.withColumnRenamed("seq", "end_seq").join(ends.drop("epoch"), round_key, "left_semi").where(
        F.col("side").isin(CT, T) & (F.col("player_id") != 0)).groupBy(*round_key, "player_id").agg(F.max("alive").alias("alive"))
    rounds = present.join(credited, [*round_key, "player_id"], "left").groupBy("player_id").agg(
        F.count("*").alias("rounds"), F.count_if(F.col("alive") | F.coalesce("credited", F.lit(False))).alias("kast_rounds"))
    return rounds.withColumn("kast_pct", F.col("kast_rounds") * 100.0 / F.col("rounds"))


def round_situations(replays: Replays) -> DataFrame:
    """Every kill and bomb plant of each decided round, and each round's start, with the situation before and after.

    A situation is ``(ct_dead, t_dead, planted)``; ``ct_won`` tells how the round ended. A round's start
    has no situation before it. Windows hold one round each.
    """
    ends = replays.round_ends.where(F.col("winner").isin(CT, T)).select(
        "demo", "epoch", F.col("seq").alias("end_seq"), (F.col("winner") == CT).alias("ct_won"))
    events = replays.live(replays.unique((KILL, PLANT)).select("demo", "seq", "kind", "killer_id", "victim_id", "killer_side", "victim_side"))
    steps = events.select("demo", "epoch", "seq", "kind", "killer_id", "victim_id", "killer_side", "victim_side").join(
        ends, ["demo", "epoch"]).where(F.col("seq") < F.col("end_seq"))
    killed = F.col("kind") == KILL
    so_far = Window.partitionBy("demo", "end_seq").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)

    def situation(frame) -> Column:
        return F.struct(F.count_if(killed & (F.col("victim_side") == CT)).over(frame).alias("ct_dead"),
                        F.count_if(killed & (F.col("victim_side") == T)).over(frame).alias("t_dead"),
                        (F.count_if(F.col("kind") == PLANT).over(frame) > 0).alias("planted"))

    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    moves = steps.select("*", situation(earlier).alias("before"), situation(so_far).alias("after"))
    start = F.struct(F.lit(0).cast("long").alias("ct_dead"), F.lit(0).cast("long").alias("t_dead"), F.lit(False).alias("planted"))
    return moves.unionByName(ends.withColumn("after", start), allowMissingColumns=True)


def win_chances(situations: DataFrame) -> DataFrame:
    """(ct_dead, t_dead, planted, rounds, ct_chance): of the rounds that reach a situation, the share that CT won."""
    reached = situations.select("demo", "end_seq", "ct_won", "after").distinct()
    return reached.groupBy("after").agg(F.count("*").alias("rounds"), F.avg(F.col("ct_won").cast("int")).alias("ct_chance")).select(
        "after.*", "rounds", "ct_chance")


def player_impact(situations: DataFrame, chances: DataFrame) -> DataFrame:
    """Per player: kills and deaths against the other side, and by how much they changed the side's chance of winning.

    A kill is worth what it adds to the chance of the killer's side; a death costs what it gave the other.
    """
    killer, victim = F.col("killer_side"), F.col("victim_side")
    hits = situations.where((F.col("kind") == KILL) & (((killer == CT) & (victim == T)) | ((killer == T) & (victim == CT))))
    chance = chances.select(F.struct("ct_dead", "t_dead", "planted").alias("state"), "ct_chance")
    valued = hits.join(chance.toDF("before", "old"), "before").join(chance.toDF("after", "new"), "after").withColumn(
        "value", F.when(killer == CT, F.col("new") - F.col("old")).otherwise(F.col("old") - F.col("new")))
    roles = valued.select(F.explode(F.array(
        F.struct(F.col("killer_id").alias("player_id"), F.lit(1).alias("kill"), F.lit(0).alias("death"), F.col("value")),
        F.struct(F.col("victim_id").alias("player_id"), F.lit(0).alias("kill"), F.lit(1).alias("death"), (-F.col("value")).alias("value")),
    )).alias("r")).select("r.*").where(F.col("player_id") != 0)
    return roles.groupBy("player_id").agg(F.sum("kill").alias("kills"), F.sum("death").alias("deaths"), F.round(F.sum("value"), 6).alias("impact"))


def player_name_history(game_events: DataFrame) -> DataFrame:
    """(player_id, name, valid_from, valid_to): which screen name a player had from when to when.

    Names are seen in kills, in any role. Of several at the same moment the smallest counts. A period
    lasts until the next name is seen; the last one is open. Bots have none.
    """
    roles = [F.struct(F.col(f"{r}_id").alias("player_id"), F.col(f"{r}_name").alias("name")) for r in ("killer", "victim", "assister")]
    seen = game_events.where(F.col("kind") == KILL).select("ts", F.explode(F.array(*roles)).alias("s")).select("s.*", "ts").where(
        (F.col("player_id") != 0) & F.col("name").isNotNull()).groupBy("player_id", "ts").agg(F.min("name").alias("name"))
    in_time = Window.partitionBy("player_id").orderBy("ts")
    changes = seen.withColumn("last", F.lag("name").over(in_time)).where(~F.col("name").eqNullSafe(F.col("last")))
    return changes.select("player_id", "name", F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to"))


def duels(replays: Replays) -> DataFrame:
    """(winner, loser, n): how often one player killed another of the other side; bots don't count."""
    killer, victim = F.col("killer_side"), F.col("victim_side")
    kills = replays.unique((KILL,)).where(
        (((killer == CT) & (victim == T)) | ((killer == T) & (victim == CT)))
        & (F.col("killer_id") != 0) & (F.col("victim_id") != 0) & (F.col("killer_id") != F.col("victim_id")))
    live = replays.live(kills.select("demo", "seq", F.col("killer_id").alias("winner"), F.col("victim_id").alias("loser")))
    return live.groupBy("winner", "loser").agg(F.count("*").alias("n"))


def player_ratings(results: DataFrame, tolerance: float = 0.005, most_steps: int = 500) -> DataFrame:
    """(player_id, wins, losses, rating) from duels (winner, loser, n).

    Ratings are Bradley-Terry strengths: a player of strength r beats one of strength s in r / (r + s)
    of their duels. Each player also has one win and one loss against a player of strength 1, which
    keeps every rating finite and makes the solution unique.

    All players' logarithmic ratings are improved at once, each to fit its own duels while the others
    stand still, and the next step is extrapolated from the last few (Anderson acceleration). Players
    and pairs stay in tables; only sums over all players reach the driver. The equations' errors, over
    what they change by with all ratings together, bound the distance to the solution; the search ends
    when that is below ``tolerance``. If it doesn't get there in ``most_steps``, it raises an error.
    """
    pairs = materialize(results, "duels")
    both = pairs.select(F.col("winner").alias("player_id"), F.col("loser").alias("opponent"), "n", F.col("n").alias("won")).union(
        pairs.select("loser", "winner", "n", F.lit(0).cast("long")))
    opponents = materialize(both.groupBy("player_id", "opponent").agg(F.sum("n").alias("n"), F.sum("won").alias("won")), "opponents")
    players = opponents.groupBy("player_id").agg(F.sum("won").alias("wins"), (F.sum("n") - F.sum("won")).alias("losses"))
    # Past logarithmic ratings and the steps that followed them, newest last.
    none = F.array().cast("array<double>")
    state = players.select("*", F.lit(0.0).alias("x"), none.alias("xs"), none.alias("steps"))
    for step in range(most_steps):
        state = materialize(_improve(state, opponents), "ratings")
        kept = min(step + 1, MEMORY + 1)
        sums = state.agg(F.max("error"), *[F.sum(F.col("steps")[i] * F.col("steps")[j]) for i in range(kept) for j in range(i, kept)]).first()
        if sums[0] is None or sums[0] < tolerance:
            return state.select("player_id", "wins", "losses", F.exp("x").alias("rating"))
        state = state.withColumn("x", _extrapolated(kept, sums[1:]))
    raise RuntimeError(f"ratings did not settle in {most_steps} steps")


def _improve(state: DataFrame, opponents: DataFrame) -> DataFrame:
    """Add each player's ``error`` at rating ``x``, and ``x`` and the step that fits its own duels to the past ones."""
    rating = state.select("player_id", F.exp("x").alias("r"))
    others = rating.withColumnRenamed("player_id", "opponent").withColumnRenamed("r", "s")
    share = opponents.join(rating, "player_id").join(others, "opponent").groupBy("player_id").agg(F.sum(F.col("n") / (F.col("r") + F.col("s"))).alias("share"))
    r, wins = F.exp("x"), F.col("wins") + 1
    expected = r * (F.col("share") + 2 / (r + 1))

    def newest(past: str, value: Column) -> Column:
        longer = F.array_append(past, value)
        return F.slice(longer, F.greatest(F.size(longer) - MEMORY, F.lit(1)), MEMORY + 1)

    return state.join(share, "player_id").select(
        "player_id", "wins", "losses", "x", (F.abs(wins - expected) / (2 * r / (1 + r) ** 2)).alias("error"),
        newest("xs", F.col("x")).alias("xs"), newest("steps", F.log(wins / expected)).alias("steps"))


def _extrapolated(kept: int, products: tuple) -> Column:
    """The next ratings, as weights of past ones: those whose steps would cancel out best."""
    inner = np.zeros((kept, kept))
    inner[np.triu_indices(kept)] = products
    inner += np.triu(inner, 1).T
    # Differences of neighbouring steps, and how much of each to take off the newest step.
    differences = np.diff(np.eye(kept), axis=0)
    gram = differences @ inner @ differences.T
    taken = np.linalg.lstsq(gram, differences @ inner[:, -1], rcond=1e-12)[0] if kept > 1 else np.zeros(0)
    weights = np.eye(kept)[-1] - taken @ differences
    return sum((F.lit(float(w)) * (F.col("xs")[i] + F.col("steps")[i]) for i, w in enumerate(weights)), F.lit(0.0))
