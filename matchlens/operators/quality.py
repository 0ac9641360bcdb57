"""Data-quality checks on decoded replays before extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T
from matchlens.operators.keys import row_code
from matchlens.operators.replay import KILL, KNOWN_KINDS, ROUND_END, SNAPSHOT_KINDS


def _issues(*pairs: tuple[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())


def game_event_issues(game_events: DataFrame, demo_headers: DataFrame) -> DataFrame:
    """One row per (demo, seq, issue) with the number of rows of that (demo, seq)."""
    per_key = game_events.groupBy("demo", "seq").agg(
        F.count("*").alias("rows"), F.max("kind").alias("kind"),
        F.max(F.col("killer_id").isNull().cast("int")).alias("no_killer"),
        F.max(F.col("victim_id").isNull().cast("int")).alias("no_victim"),
        F.max(F.col("weapon").isNull().cast("int")).alias("no_weapon"),
        F.max(F.col("winner").isNull().cast("int")).alias("no_winner"),
    )
    headed = per_key.join(demo_headers.select("demo", F.lit(True).alias("has_header")), "demo", "left")
    kind = F.col("kind")
    issues = _issues(
        ("repeated", F.col("rows") > 1),
        ("no_header", F.col("has_header").isNull()),
        ("unknown_kind", ~F.coalesce(kind.isin(*KNOWN_KINDS), F.lit(False))),
        ("world_kill", (kind == KILL) & (F.col("no_killer") == 1)),
        ("kill_missing_victim", (kind == KILL) & (F.col("no_victim") == 1)),
        ("kill_missing_weapon", (kind == KILL) & (F.col("no_weapon") == 1)),
        ("round_end_missing_winner", (kind == ROUND_END) & (F.col("no_winner") == 1)),
    )
    return headed.select("demo", "seq", F.explode(issues).alias("issue"), "rows")


def split_game_events(game_events: DataFrame, issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) events, together all rows.

    Rows of a reported (demo, seq) are set apart. An event that is merely repeated stays clean once.
    """
    flagged = issues.where(F.col("issue") != "repeated").select("demo", "seq", F.lit(True).alias("_flagged")).distinct()
    copy = F.row_number().over(Window.partitionBy("demo", "seq").orderBy("kind"))
    marked = game_events.withColumn("_copy", copy).join(flagged, ["demo", "seq"], "left")
    clean = F.col("_flagged").isNull() & (F.col("_copy") == 1)
    return (marked.where(clean).select(*game_events.columns), marked.where(~clean).select(*game_events.columns))


def player_state_issues(player_states: DataFrame, game_events: DataFrame) -> DataFrame:
    """One row per (demo, seq, slot, issue) with the number of rows of that (demo, seq, slot)."""
    # A row is shuffled once, as its key, its own issues and a code that tells repeats from conflicts.
    rows = player_states.select(
        "demo", "seq", "slot", row_code(player_states).alias("code"),
        (~F.coalesce(F.col("side").isin(CT, T, "Spectate"), F.lit(False))).alias("bad_side"), F.col("money").isNull().alias("no_money"),
    ).repartition("demo", "seq")
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    per_slot = distinct_rows.groupBy("demo", "seq", "slot").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants"), F.max("copies").alias("max_copies"),
        F.bool_or("bad_side").alias("bad_side"), F.bool_or("no_money").alias("no_money"),
    )
    kinds = game_events.groupBy("demo", "seq").agg(F.max("kind").alias("kind"))
    joined = per_slot.join(kinds, ["demo", "seq"], "left")
    issues = _issues(
        ("repeated", F.col("max_copies") > 1),
        ("slot_conflict", F.col("variants") > 1),
        ("no_event", F.col("kind").isNull()),
        ("not_snapshot", F.col("kind").isNotNull() & ~F.col("kind").isin(*SNAPSHOT_KINDS)),
        ("bad_side", F.col("bad_side")),
        ("money_missing", F.col("no_money")),
    )
    return joined.select("demo", "seq", "slot", F.explode(issues).alias("issue"), "rows")
