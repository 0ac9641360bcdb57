"""Jobs over decoded replays (``game_events``, ``player_states``, ``demo_headers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import clans, players
from matchlens.operators.quality import game_event_issues, player_state_issues, split_game_events
from matchlens.operators.replay import GRENADE_TAGS, Replays
from matchlens.operators.spatial import kmeans_centres
from matchlens.session import materialize, new_output_path
from matchlens.sources.tables import read_table


def replays(spark: SparkSession, folder: str, max_restart_rounds: int = 16) -> Replays:
    """The decoded replays of ``folder``."""
    return Replays(
        read_table(spark, folder, "game_events"),
        read_table(spark, folder, "player_states"),
        read_table(spark, folder, "demo_headers"),
        max_restart_rounds=max_restart_rounds,
    )


def match_segments(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).match_segments()


def live_segment(spark: SparkSession, folder: str, max_restart_rounds: int = 16) -> DataFrame:
    return replays(spark, folder, max_restart_rounds).live_segment


def live_events(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).live_events()


def round_epochs(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).round_epochs()


def extract_kills(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).extract_kills()


def extract_grenades(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).extract_grenades()


def kill_feed(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).kill_feed()


def start_money(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).start_money()


def saved_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).saved_equipment()


def equipment_value(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).equipment_value()


def round_loadouts(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).round_loadouts()


def bomb_counts(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).bomb_counts()


def team_distance(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).team_distance()


def survivors(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).survivors()


def top_fragger(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).top_fragger()


def running_score(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).running_score()


def team_kda(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).team_kda()


def clutch_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).clutch_rounds()


def round_economy_swing(spark: SparkSession, folder: str, full_buy: int = 20000) -> DataFrame:
    return replays(spark, folder).economy_swing(full_buy)


def first_last_winner(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).first_last_winner()


def round_results(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).round_results()


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).match_results()


def scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    return replays(spark, folder).scoreboard()


def player_kill_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Career kills, deaths, headshot share and matches per player over extracted kills (bots excluded)."""
    kills = replays(spark, folder).extract_kills()
    roles = kills.select(
        "demo",
        F.explode(F.array(
            F.struct(F.col("killer_id").alias("player_id"), F.lit(1).alias("k"), F.lit(0).alias("d"),
                     F.coalesce(F.col("headshot"), F.lit(False)).cast("int").alias("h")),
            F.struct(F.col("victim_id").alias("player_id"), F.lit(0).alias("k"), F.lit(1).alias("d"), F.lit(0).alias("h")),
        )).alias("r"),
    ).select("demo", "r.*").where(F.col("player_id") != 0)
    stats = roles.groupBy("player_id").agg(
        F.sum("k").cast("bigint").alias("kills"), F.sum("d").cast("bigint").alias("deaths"),
        F.sum("h").cast("bigint").alias("headshots"), F.count_distinct("demo").alias("matches"),
    )
    return stats.select(
        "player_id", "kills", "deaths", "headshots",
        F.try_divide(F.col("headshots") * 100.0, F.col("kills")).alias("headshot_pct"), "matches",
    )


def grenade_heat_zones(spark: SparkSession, folder: str, map_name: str = "de_dust2", k: int = 10, max_iter: int = 100) -> DataFrame:
    """K-means centres of grenade detonations on one map, separately for each grenade type.

    One Spark ML fit per grenade type (five fixed types), each distributed over
    that type's points.
    """
    nades = replays(spark, folder).extract_grenades().where(
        (F.lower(F.col("map")) == map_name.lower()) & F.col("pos.x").isNotNull() & F.col("pos.y").isNotNull() & F.col("pos.z").isNotNull()
    ).select("event", F.col("pos.x").alias("x"), F.col("pos.y").alias("y"), F.col("pos.z").alias("z"))
    out = None
    for tag in GRENADE_TAGS.values():
        centres = kmeans_centres(spark, nades.where(F.col("event") == tag), k, max_iter)
        centres = centres.select(F.lit(tag).alias("event"), "zone", "x", "y", "z")
        out = centres if out is None else out.unionByName(centres)
    return out


def validate_game_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the issues found, the clean events and the quarantined ones apart under ``out``; return the issues."""
    out = out or new_output_path(spark, "event-quarantine")
    events = read_table(spark, folder, "game_events")
    issues = game_event_issues(events, read_table(spark, folder, "demo_headers"))
    issues.write.mode("overwrite").parquet(f"{out}/issues")
    written = spark.read.parquet(f"{out}/issues")
    clean, flagged = split_game_events(events, written)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    return written


def quarantine_game_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The events that validation sets apart from the clean ones."""
    out = out or new_output_path(spark, "event-quarantine")
    validate_game_events(spark, folder, out)
    return spark.read.parquet(f"{out}/quarantine")


def validate_player_states(spark: SparkSession, folder: str) -> DataFrame:
    return player_state_issues(read_table(spark, folder, "player_states"), read_table(spark, folder, "game_events"))


def player_kast(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rounds in which each player had a kill or assist, survived or was traded."""
    return players.player_kast(replays(spark, folder))


def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Players rated by whom they beat in duels."""
    return players.player_ratings(players.duels(replays(spark, folder)))


def clan_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and rounds won and lost per clan."""
    return clans.clan_standings(replays(spark, folder))


def match_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each clan's earlier results at the moment a match began."""
    return clans.match_form(replays(spark, folder))


def player_impact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Players rated by how their kills and deaths changed the chance to win; the chances go to ``out/win_chances``."""
    out = out or new_output_path(spark, "player-impact")
    situations = materialize(players.round_situations(replays(spark, folder)), "round-situations")
    players.win_chances(situations).write.mode("overwrite").parquet(f"{out}/win_chances")
    return players.player_impact(situations, spark.read.parquet(f"{out}/win_chances"))


def player_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which screen name each player used from when to when."""
    return players.player_name_history(read_table(spark, folder, "game_events"))
