"""Replay extraction: decoded events and player snapshots to kill, round and match records.

A replay holds warm-ups and restarts; each ``match_started`` opens a new segment.
The live segment is the first with more than ``max_restart_rounds`` round ends,
or else the last one. Inside it, ``round_start`` events open epochs (the scope of
per-round tallies) and ``round_end`` events close rounds.

How it scales:

* Events and snapshots are deduplicated on their keys, which hash on
  ``(demo, seq)``; a demo with a huge share of rows still spreads over tasks.
* Snapshots are reduced to one row per event (side sums, loadout strings) on the
  same partitioning, so the join to events needs no further exchange.
* Segment, epoch and round numbers are computed on the *boundary skeleton* only
  (match starts, round starts and round ends: a few rows per round). They become
  spans ``[start, end)`` of ``seq``; rows receive their span through an equi-join
  on ``(demo, seq >> bucket_bits)`` plus a range test. Tick rows, the bulk of the
  data, therefore never meet in a per-demo window.
* Per-round tallies are partial/final aggregates keyed by the closing round end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T
from matchlens.functions.names import normalize_clan
from matchlens.operators.keys import likely_among, row_code
from matchlens.operators.running import running
from matchlens.session import materialize

MATCH_STARTED, ROUND_START, ROUND_END = "match_started", "round_start", "round_end"
FREEZE_END, TICK, KILL = "freezetime_ended", "tick_done", "player_killed"
PLANT, DEFUSE, HALF = "bomb_planted", "bomb_defused", "last_round_half"
SNAPSHOT_KINDS = (ROUND_START, FREEZE_END, TICK, ROUND_END)
# Kind of the rows holding summed tick speeds of a round window.
TICK_SUM = "tick_sum"
BOUNDARY_KINDS = (MATCH_STARTED, ROUND_START, ROUND_END)

# Record tag of each grenade kind.
GRENADE_TAGS = {"smoke": "smokeNade", "fire": "fireNade", "flash": "flashNade", "decoy": "decoyNade", "he": "heNadeExplodedNade"}

# Every event kind the decoder emits.
ROUND_COLUMNS = (
    "demo", "seq", "map", "round_number", "ct_score", "t_score", "ct_survivors", "t_survivors",
    "ct_start_money", "t_start_money", "ct_equip_value", "t_equip_value", "ct_saved", "t_saved",
    "ct_walk", "t_walk", "ct_kills", "t_kills", "ct_deaths", "t_deaths", "ct_assists", "t_assists",
    "plants", "defuses", "top_fragger_id", "top_fragger_kills", "winning_faction",
    "ct_equipment", "t_equipment",
)

# Per-side snapshot sums that round records read.
SNAPSHOT_FIGURES = ("ct_money", "t_money", "ct_saved", "t_saved", "ct_equip", "t_equip", "ct_alive", "t_alive",
                    "ct_kills", "t_kills", "ct_deaths", "t_deaths", "ct_assists", "t_assists")

# Width, in bits of seq, of the buckets that bound each window over the skeleton.
SKELETON_BITS = 24
# Width, in bits of the round index, of the buckets that bound windows over round ends.
ROUND_BITS = 10

# Event kinds that round records read.
ROUND_KINDS = (ROUND_START, FREEZE_END, HALF, ROUND_END, PLANT, DEFUSE, TICK, KILL)

KNOWN_KINDS = (MATCH_STARTED, ROUND_START, FREEZE_END, TICK, KILL, PLANT, DEFUSE, HALF, ROUND_END,
               "smoke", "fire", "flash", "decoy", "he", "demo_end")


def unique_events(game_events: DataFrame) -> DataFrame:
    """Events with repeated deliveries removed; rows equal in (demo, seq) are copies."""
    return game_events.dropDuplicates(["demo", "seq"])


def unique_states(player_states: DataFrame) -> DataFrame:
    """Snapshot rows with identical repeats counted once, hash-partitioned on (demo, seq)."""
    return player_states.repartition("demo", "seq").dropDuplicates()


def _side_sum(side: str, value: Column) -> Column:
    return F.sum(F.when(F.col("side") == side, value))


def _side_count(side: str, cond: Column) -> Column:
    return F.count_if((F.col("side") == side) & cond)


def _kit(side: str) -> Column:
    """Loadout string of one side at a freeze end: players in slot order, each closed by 'END'."""
    entry = F.struct("slot", "player_id", "weapons", "alive", "money", "equip_value")
    players = F.array_sort(F.collect_list(F.when((F.col("side") == side) & (F.col("kind") == FREEZE_END), entry)))
    tokens = F.flatten(F.transform(players, lambda p: F.array_append(p["weapons"], F.lit("END"))))
    return F.array_join(tokens, "-")


def snapshot_sums(events: DataFrame, states: DataFrame) -> DataFrame:
    """One row per snapshot event with per-side sums of its player rows.

    Only rows whose side is exactly CounterTerrorist or Terrorist count; casters
    are ignored. Loadout strings are built for freeze ends only. Rows of other events go
    before the shuffle, as the bulk of the snapshots belongs to ticks.
    """
    near = likely_among(states, events, ["demo", "seq"])
    rows = near.join(unique_events(events).select("demo", "seq", "kind"), ["demo", "seq"]).dropDuplicates()
    return rows.groupBy("demo", "seq").agg(
        _side_sum(CT, F.col("money")).alias("ct_money"), _side_sum(T, F.col("money")).alias("t_money"),
        _side_sum(CT, F.when(F.col("alive"), F.col("equip_value"))).alias("ct_saved"),
        _side_sum(T, F.when(F.col("alive"), F.col("equip_value"))).alias("t_saved"),
        _side_sum(CT, F.col("equip_value")).alias("ct_equip"), _side_sum(T, F.col("equip_value")).alias("t_equip"),
        _side_count(CT, F.col("alive")).alias("ct_alive"), _side_count(T, F.col("alive")).alias("t_alive"),
        _side_sum(CT, F.col("kills")).alias("ct_kills"), _side_sum(T, F.col("kills")).alias("t_kills"),
        _side_sum(CT, F.col("deaths")).alias("ct_deaths"), _side_sum(T, F.col("deaths")).alias("t_deaths"),
        _side_sum(CT, F.col("assists")).alias("ct_assists"), _side_sum(T, F.col("assists")).alias("t_assists"),
        _kit(CT).alias("ct_kit"), _kit(T).alias("t_kit"),
    )


def speed_sums(events: DataFrame, states: DataFrame) -> DataFrame:
    """One row per snapshot event with the summed speeds (3-D norms) of each side's players.

    Ticks hold nearly all snapshot rows, so a row is shuffled as its speed and a code that tells repeats, and
    is summed before the join, which then sorts one row per event.
    """
    speed = F.sqrt(F.col("velocity.x") ** 2 + F.col("velocity.y") ** 2 + F.col("velocity.z") ** 2)
    moves = states.where(F.col("side").isin(CT, T)).select(
        "demo", "seq", (F.col("side") == CT).alias("is_ct"), speed.alias("speed"), row_code(states).alias("code"))
    sums = moves.repartition("demo", "seq").dropDuplicates(["demo", "seq", "code"]).groupBy("demo", "seq").agg(
        F.sum(F.when(F.col("is_ct"), F.col("speed"))).alias("ct_speed"), F.sum(F.when(~F.col("is_ct"), F.col("speed"))).alias("t_speed"))
    return sums.join(unique_events(events).select("demo", "seq"), ["demo", "seq"])


def _as_int(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("int")


class Replays:
    """Lazily built frames of one set of decoded replays.

    ``game_events`` is required; ``player_states`` and ``demo_headers`` only for
    the outputs that read them. Nothing runs until a returned DataFrame is acted on.
    """

    def __init__(self, game_events: DataFrame, player_states: DataFrame | None = None,
                 demo_headers: DataFrame | None = None, max_restart_rounds: int = 16, bucket_bits: int = 16):
        self.raw_events = game_events
        self.raw_states = player_states
        self.headers = demo_headers
        self.max_restart_rounds = max_restart_rounds
        self.bucket_bits = bucket_bits
        self._facts: dict[tuple[str, ...], DataFrame] = {}

    # -- events, segments and spans -------------------------------------------------

    @cached_property
    def events(self) -> DataFrame:
        return unique_events(self.raw_events)

    def unique(self, kinds: tuple[str, ...]) -> DataFrame:
        """Events of ``kinds`` with repeats removed.

        Copies of a (demo, seq) are identical, so filtering before deduplication is
        exact; the filter then reaches the scan and only these rows are shuffled.
        """
        return unique_events(self.raw_events.where(F.col("kind").isin(*kinds)))

    @cached_property
    def extent(self) -> DataFrame:
        """Per demo: first and last seq (repeats do not change them)."""
        return self.raw_events.groupBy("demo").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))

    @cached_property
    def numbered_boundaries(self) -> DataFrame:
        """An opening marker per demo and every boundary, numbered in seq order.

        ``idx`` is the position, ``segment`` the match starts so far, ``epoch`` and
        ``round_index`` the round starts and round ends so far within the segment.
        All are two-level running counts, so a demo of any length is spread over
        tasks by seq bucket. The table (a few rows per round) is written once.
        """
        opener = self.extent.select("demo", F.col("first_seq").alias("seq"), F.lit("open").alias("kind"), F.lit(0).alias("rank"),
                                    "last_seq")
        marks = self.unique(BOUNDARY_KINDS).select("demo", "seq", "kind", F.lit(1).alias("rank"),
                                                   F.lit(None).cast("long").alias("last_seq"))
        kind = F.col("kind")
        rows = opener.unionByName(marks).withColumn("_ord", F.col("seq") * 2 + F.col("rank"))
        counted = running(rows, ["demo"], "_ord", {
            "idx": (F.lit(1), "sum"),
            "segment": ((kind == MATCH_STARTED).cast("int"), "sum"),
            "starts": ((kind == ROUND_START).cast("int"), "sum"),
            "ends": ((kind == ROUND_END).cast("int"), "sum"),
        }, bits=SKELETON_BITS + 1)
        # Counts at each segment's opening match start, taken off to restart them per segment.
        base = counted.where(kind == MATCH_STARTED).select(
            "demo", "segment", F.col("starts").alias("base_starts"), F.col("ends").alias("base_ends"))
        numbered = counted.join(base, ["demo", "segment"], "left").select(
            "demo", "seq", "kind", "rank", "idx", "last_seq", F.col("segment").cast("int").alias("segment"),
            (F.col("starts") - F.coalesce("base_starts", F.lit(0))).cast("int").alias("epoch"),
            (F.col("ends") - F.coalesce("base_ends", F.lit(0))).cast("int").alias("round_index"),
        )
        return materialize(numbered, "numbered-boundaries")

    @cached_property
    def boundaries(self) -> DataFrame:
        """Match starts, round starts and round ends with their segment number."""
        return self.numbered_boundaries.where(F.col("rank") == 1).select("demo", "seq", "kind", "segment")

    @cached_property
    def live_segment(self) -> DataFrame:
        """Per demo: the segment holding the real match."""
        per_demo = self.boundaries.groupBy("demo").agg(F.max("segment").alias("last"))
        ends = self.boundaries.where(F.col("kind") == ROUND_END).groupBy("demo", "segment").agg(F.count("*").alias("ends"))
        long_enough = ends.where(F.col("ends") > self.max_restart_rounds).groupBy("demo").agg(F.min("segment").alias("first_long"))
        demos = self.numbered_boundaries.where(F.col("rank") == 0).select("demo")
        return (
            demos.join(per_demo, "demo", "left").join(long_enough, "demo", "left")
            .select("demo", F.coalesce("first_long", "last", F.lit(0)).cast("int").alias("segment"))
        )

    @cached_property
    def spans(self) -> DataFrame:
        """Half-open seq ranges between consecutive boundaries, with the numbers valid inside them.

        ``target`` is the round end that closes the range's round window, if the
        next boundary is a round end; ``live`` marks ranges of the live segment.
        The table holds a few rows per round; it is written to the shared
        work folder once, so every consumer reads it instead of recomputing it.
        """
        return materialize(self._spans(), "round-spans")

    def _spans(self) -> DataFrame:
        numbered = self.numbered_boundaries
        following = numbered.select("demo", (F.col("idx") - 1).alias("idx"), F.col("seq").alias("next_seq"),
                                    F.col("kind").alias("next_kind"))
        last = numbered.where(F.col("rank") == 0).select("demo", F.col("last_seq").alias("demo_last_seq"))
        bounded = (
            numbered.join(following, ["demo", "idx"], "left")
            .join(last, "demo")
            .join(self.live_segment.withColumnRenamed("segment", "live_segment"), "demo")
        )
        end = F.coalesce(F.col("next_seq"), F.col("demo_last_seq") + 1)
        return bounded.select(
            "demo", F.col("seq").alias("start"), end.alias("end"), "segment", "epoch", "round_index",
            F.when(F.col("next_kind") == ROUND_END, F.col("next_seq")).alias("target"),
            (F.col("segment") == F.col("live_segment")).alias("live"),
        ).where(F.col("end") > F.col("start"))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Give each row (demo, seq) the segment, epoch, round index, target and live flag of its span.

        A range join: equi-join on (demo, seq bucket), then the range test. Spans
        are repeated over the buckets they cover; buckets bound the work per key.
        """
        bits = self.bucket_bits
        spans = self.spans.select(
            "*", F.explode(F.sequence(F.shiftright("start", bits), F.shiftright(F.col("end") - 1, bits))).alias("_bucket")
        ).withColumnRenamed("demo", "_sdemo")
        keyed = rows.withColumn("_bucket", F.shiftright("seq", bits))
        cond = (
            (keyed["demo"] == spans["_sdemo"]) & (keyed["_bucket"] == spans["_bucket"])
            & (keyed["seq"] >= spans["start"]) & (keyed["seq"] < spans["end"])
        )
        return keyed.join(spans, cond).drop("_sdemo", "_bucket", "start", "end")

    def live(self, rows: DataFrame) -> DataFrame:
        """Rows of the live segment, with their epoch, round index and target."""
        return self.attach(rows).where(F.col("live")).drop("live")

    # -- per-event outputs ----------------------------------------------------------

    def match_segments(self) -> DataFrame:
        return self.attach(self.events.select("demo", "seq", "kind")).select("demo", "seq", "kind", "segment")

    def live_events(self) -> DataFrame:
        return self.live(self.events.select("demo", "seq", "kind")).select("demo", "seq", "kind", "segment")

    def round_epochs(self) -> DataFrame:
        return self.live(self.events.select("demo", "seq", "kind")).select("demo", "seq", "kind", "epoch", "round_index")

    def _with_map(self, df: DataFrame) -> DataFrame:
        return df.join(self.headers.select("demo", "map"), "demo", "left")

    def complete_kills(self) -> DataFrame:
        """Kill events with killer, victim and weapon present."""
        return self.unique((KILL,)).where(
            F.col("killer_id").isNotNull() & F.col("victim_id").isNotNull() & F.col("weapon").isNotNull()
        )

    def extract_kills(self) -> DataFrame:
        """One record per live kill with killer, victim and weapon present."""
        kills = self.complete_kills()
        cols = ["killer_id", "killer_pos", "weapon", "headshot", "penetrated", "victim_id", "victim_pos"]
        live = self.live(kills.select("demo", "seq", *cols))
        return self._with_map(live).select("demo", "seq", "map", *cols)

    def extract_grenades(self) -> DataFrame:
        """Positions of live grenade detonations, tagged by grenade type."""
        tag = F.create_map(*[F.lit(x) for kv in GRENADE_TAGS.items() for x in kv])[F.col("kind")]
        nades = self.unique(tuple(GRENADE_TAGS)).select("demo", "seq", tag.alias("event"), "pos")
        return self._with_map(self.live(nades)).select("demo", "seq", "event", "map", "pos")

    def kill_feed(self) -> DataFrame:
        """One readable line per live kill: ``killer + assister [weapon][HS][Wall] victim``."""

        def player(prefix: str) -> Column:
            side = F.col(f"{prefix}_side")
            s = F.when(side == CT, "CT").when(side == T, "T").otherwise("")
            return F.concat(F.lit("<"), F.coalesce(F.col(f"{prefix}_name"), F.lit("")), F.lit("><"),
                            F.col(f"{prefix}_id").cast("string"), F.lit("><"), s, F.lit(">"))

        kills = self.complete_kills()
        line = F.concat(
            player("killer"),
            F.when(F.col("assister_id").isNotNull(), F.concat(F.lit(" + "), player("assister"))).otherwise(""),
            F.lit(" ["), F.col("weapon"), F.lit("]"),
            F.when(F.col("headshot"), F.lit("[HS]")).otherwise(""),
            F.when(F.col("penetrated") > 0, F.lit("[Wall]")).otherwise(""),
            F.lit(" "), player("victim"),
        )
        return self.live(kills.select("demo", "seq", line.alias("line"))).select("demo", "seq", "line")

    # -- per-round outputs ----------------------------------------------------------

    def _round_rows(self, snapshots: tuple[str, ...]) -> DataFrame:
        """The facts that round records read, attached to their spans and written once.

        Rows: live round starts, freeze ends, half-time flags, round ends, bomb
        events and kills (a few per round). Events of the kinds in ``snapshots`` have the
        per-side sums of their own snapshot; other snapshots are not read. If ticks are among
        those kinds, one 'tick_sum' row per round window holds the summed player speeds of its
        ticks, the bulk of the data, so every per-round output reads a few rows per round.
        """
        if snapshots not in self._facts:
            rows = self.unique(tuple(k for k in ROUND_KINDS if k != TICK)).select(
                "demo", "seq", "kind", "winner", "ct_clan", "t_clan", "killer_id")
            own = tuple(k for k in snapshots if k != TICK)
            if own:
                sums = snapshot_sums(self.raw_events.where(F.col("kind").isin(*own)), self.raw_states)
                rows = rows.join(sums, ["demo", "seq"], "left")
            else:
                rows = rows.withColumns({c: F.lit(None).cast("long") for c in SNAPSHOT_FIGURES}
                                        | {c: F.lit(None).cast("string") for c in ("ct_kit", "t_kit")})
            facts = self.live(rows).withColumns({c: F.lit(None).cast("double") for c in ("ct_speed", "t_speed")})
            if TICK in snapshots:
                ticks = speed_sums(self.raw_events.where(F.col("kind") == TICK), self.raw_states)
                sums = self.live(ticks).where(F.col("target").isNotNull()).groupBy("demo", "epoch", "target").agg(
                    F.sum("ct_speed").alias("ct_speed"), F.sum("t_speed").alias("t_speed"),
                    F.max("round_index").alias("round_index"), F.max("segment").alias("segment"),
                ).withColumns({"kind": F.lit(TICK_SUM), "seq": F.col("target")})
                facts = facts.unionByName(sums, allowMissingColumns=True)
            self._facts[snapshots] = materialize(facts, "round-facts")
        return self._facts[snapshots]

    def _ends(self, snapshots: tuple[str, ...]) -> DataFrame:
        return self._round_rows(snapshots).where(F.col("kind") == ROUND_END).select(
            "demo", "seq", "epoch", "round_index", "winner", "ct_clan", "t_clan")

    @cached_property
    def round_ends(self) -> DataFrame:
        """Live round ends: demo, seq, epoch, round_index, winner and clans."""
        return self._ends(())

    def _window_content(self, kinds: tuple[str, ...], snapshots: tuple[str, ...]) -> DataFrame:
        """Live rows of ``kinds`` that fall in some round window, with epoch and target."""
        rows = self._round_rows(snapshots)
        return rows.where(F.col("kind").isin(*kinds) & F.col("target").isNotNull())

    def _spread(self, increments: DataFrame, snapshots: tuple[str, ...]) -> DataFrame:
        """Give increments keyed by (demo, epoch, target) to every round end of the epoch at or after target.

        Tallies reset at round start, not at round end, so a round end's window is
        every earlier event of its epoch. The join key (demo, epoch) holds the
        round ends of one epoch: one in a clean replay, a few where starts are missing.
        """
        ends = self._ends(snapshots).select("demo", "epoch", F.col("seq").alias("end_seq"))
        return increments.join(ends, ["demo", "epoch"]).where(F.col("target") <= F.col("end_seq"))

    def _kill_leaders(self, snapshots: tuple[str, ...]) -> DataFrame:
        """Per round end with kills in its window: struct b = (n, killer_id) of the top fragger."""
        kills = self._window_content((KILL,), snapshots).where(F.col("killer_id").isNotNull())
        per_player = kills.groupBy("demo", "epoch", "target", "killer_id").agg(F.count("*").alias("n"), F.min("seq").alias("first"))
        totals = self._spread(per_player, snapshots).groupBy("demo", "end_seq", "killer_id").agg(
            F.sum("n").alias("n"), F.min("first").alias("first")
        )
        # Most kills first; among equals, the earliest first kill.
        return totals.groupBy("demo", F.col("end_seq").alias("seq")).agg(
            F.max_by(F.struct("n", "killer_id"), F.struct("n", (-F.col("first")).alias("f"))).alias("b")
        )

    def round_tallies(self, snapshots: tuple[str, ...] = SNAPSHOT_KINDS) -> DataFrame:
        """Per live round end: plants, defuses, summed speeds, freeze-end kits and the top fragger."""
        kind = F.col("kind")
        content = self._window_content((PLANT, DEFUSE, TICK_SUM, FREEZE_END), snapshots)
        increments = content.groupBy("demo", "epoch", "target").agg(
            F.count_if(kind == PLANT).alias("plants"), F.count_if(kind == DEFUSE).alias("defuses"),
            F.sum(F.when(kind == TICK_SUM, F.col("ct_speed"))).alias("ct_speed"),
            F.sum(F.when(kind == TICK_SUM, F.col("t_speed"))).alias("t_speed"),
            F.collect_list(F.when(kind == FREEZE_END, F.struct("seq", "ct_kit", "t_kit"))).alias("kits"),
        )
        tallies = self._spread(increments, snapshots).groupBy("demo", F.col("end_seq").alias("seq")).agg(
            F.sum("plants").alias("plants"), F.sum("defuses").alias("defuses"),
            F.sum("ct_speed").alias("ct_speed"), F.sum("t_speed").alias("t_speed"),
            F.array_sort(F.flatten(F.collect_list("kits"))).alias("kits"),
        )
        best = self._kill_leaders(snapshots)

        def kit(side: str) -> Column:
            parts = F.filter(F.transform(F.col("kits"), lambda k: k[side]), lambda x: F.coalesce(x, F.lit("")) != "")
            return F.coalesce(F.array_join(parts, "-"), F.lit(""))

        tick_time = self.headers.select("demo", "tick_time")
        joined = self._ends(snapshots).select("demo", "seq").join(tallies, ["demo", "seq"], "left").join(
            best, ["demo", "seq"], "left").join(tick_time, "demo", "left")
        return joined.select(
            "demo", "seq",
            _as_int(F.col("plants")).alias("plants"), _as_int(F.col("defuses")).alias("defuses"),
            (F.coalesce(F.col("ct_speed"), F.lit(0.0)) * F.col("tick_time")).alias("ct_walk"),
            (F.coalesce(F.col("t_speed"), F.lit(0.0)) * F.col("tick_time")).alias("t_walk"),
            kit("ct_kit").alias("ct_equipment"), kit("t_kit").alias("t_equipment"),
            F.coalesce(F.col("b.killer_id"), F.lit(0)).cast("bigint").alias("top_fragger_id"),
            _as_int(F.col("b.n")).alias("top_fragger_kills"),
        )

    def bomb_counts(self) -> DataFrame:
        kind = F.col("kind")
        content = self._window_content((PLANT, DEFUSE), ())
        increments = content.groupBy("demo", "epoch", "target").agg(
            F.count_if(kind == PLANT).alias("plants"), F.count_if(kind == DEFUSE).alias("defuses")
        )
        tallies = self._spread(increments, ()).groupBy("demo", F.col("end_seq").alias("seq")).agg(
            F.sum("plants").alias("plants"), F.sum("defuses").alias("defuses")
        )
        return self._ends(()).join(tallies, ["demo", "seq"], "left").select(
            "demo", "seq", _as_int(F.col("plants")).alias("plants"), _as_int(F.col("defuses")).alias("defuses")
        )

    def top_fragger(self) -> DataFrame:
        return self._ends(()).select("demo", "seq").join(self._kill_leaders(()), ["demo", "seq"], "left").select(
            "demo", "seq",
            F.coalesce(F.col("b.killer_id"), F.lit(0)).cast("bigint").alias("top_fragger_id"),
            _as_int(F.col("b.n")).alias("top_fragger_kills"),
        )

    def team_distance(self) -> DataFrame:
        return self.round_tallies((TICK,)).select("demo", "seq", "ct_walk", "t_walk")

    def round_loadouts(self) -> DataFrame:
        return self.round_tallies((FREEZE_END,)).select("demo", "seq", "ct_equipment", "t_equipment")

    def round_state(self, snapshots: tuple[str, ...] = SNAPSHOT_KINDS) -> DataFrame:
        """Per live round end: values read at that moment and values carried from earlier events.

        Round-start values come from the round start that opened the epoch (an
        equi-join on epoch); freeze-end values from the latest freeze end before
        the round end, found with a running maximum over round indexes; the
        half-time swap and the scores from running sums over round ends. Figures of
        snapshot kinds that are not in ``snapshots`` are 0.
        """
        facts = self._round_rows(snapshots)
        kind = F.col("kind")
        ends = facts.where(kind == ROUND_END).drop("ct_money", "t_money", "ct_saved", "t_saved", "ct_equip", "t_equip")
        starts = facts.where(kind == ROUND_START).select(
            "demo", "epoch",
            _as_int(F.col("ct_money")).alias("ct_start_money"), _as_int(F.col("t_money")).alias("t_start_money"),
            _as_int(F.col("ct_saved")).alias("ct_saved_at_start"), _as_int(F.col("t_saved")).alias("t_saved_at_start"),
        )
        freezes = facts.where(kind == FREEZE_END).groupBy("demo", F.col("round_index").alias("fz")).agg(
            F.max_by(F.struct(_as_int(F.col("ct_equip")).alias("ct_equip_value"),
                              _as_int(F.col("t_equip")).alias("t_equip_value")), F.col("seq")).alias("equip"))
        halves = facts.where(kind == HALF).groupBy("demo", "round_index").agg(F.count("*").alias("flags"))
        halves = halves.select("demo", (F.col("round_index") + 1).alias("round_index"), "flags")
        flagged = ends.join(halves, ["demo", "round_index"], "left").withColumn(
            "swap", (F.coalesce(F.col("flags"), F.lit(0)) > 0).cast("int"))
        # One running pass over freeze markers and round ends: a freeze end counted
        # after j round ends precedes round end r exactly when j < r; swaps count
        # the half-time flags of earlier rounds.
        markers = freezes.select("demo", (F.col("fz") * 2 + 1).alias("_k"), F.col("fz").alias("_fz"),
                                 F.lit(None).cast("long").alias("seq"), F.lit(0).alias("swap"))
        end_keys = flagged.select("demo", (F.col("round_index") * 2).alias("_k"), F.lit(None).cast("int").alias("_fz"), "seq", "swap")
        latest = running(markers.unionByName(end_keys), ["demo"], "_k",
                         {"best": (F.col("_fz"), "max"), "swaps": (F.col("swap"), "sum")}, bits=ROUND_BITS + 1)
        latest = latest.where(F.col("seq").isNotNull()).select(
            "demo", "seq", "best", ((F.col("swaps") - F.col("swap")) % 2).alias("parity"))
        with_parity = (
            flagged.join(starts, ["demo", "epoch"], "left")
            .join(latest, ["demo", "seq"], "left")
            .join(freezes.withColumnRenamed("fz", "best"), ["demo", "best"], "left")
        )
        ct_win, t_win = F.col("winner") == CT, F.col("winner") == T
        a_win = (ct_win & (F.col("parity") == 0)) | (t_win & (F.col("parity") == 1))
        b_win = (t_win & (F.col("parity") == 0)) | (ct_win & (F.col("parity") == 1))
        scored = running(with_parity, ["demo"], "round_index", {
            "a": (F.coalesce(a_win, F.lit(False)).cast("int"), "sum"),
            "b": (F.coalesce(b_win, F.lit(False)).cast("int"), "sum"),
        }, bits=ROUND_BITS)
        zero = F.lit(0)
        return scored.select(
            "demo", "seq", "epoch", "round_index", "winner", "ct_clan", "t_clan", "parity",
            F.coalesce(F.col("ct_start_money"), zero).alias("ct_start_money"),
            F.coalesce(F.col("t_start_money"), zero).alias("t_start_money"),
            F.coalesce(F.col("ct_saved_at_start"), zero).alias("ct_saved"),
            F.coalesce(F.col("t_saved_at_start"), zero).alias("t_saved"),
            F.coalesce(F.col("equip.ct_equip_value"), zero).alias("ct_equip_value"),
            F.coalesce(F.col("equip.t_equip_value"), zero).alias("t_equip_value"),
            _as_int(F.col("ct_alive")).alias("ct_survivors"), _as_int(F.col("t_alive")).alias("t_survivors"),
            *[_as_int(F.col(c)).alias(c) for c in ("ct_kills", "t_kills", "ct_deaths", "t_deaths", "ct_assists", "t_assists")],
            F.when(F.col("parity") == 0, F.col("a")).otherwise(F.col("b")).cast("int").alias("ct_score"),
            F.when(F.col("parity") == 0, F.col("b")).otherwise(F.col("a")).cast("int").alias("t_score"),
        ).withColumn("round_number", F.col("ct_score") + F.col("t_score"))

    def start_money(self) -> DataFrame:
        return self.round_state((ROUND_START,)).select("demo", "seq", "ct_start_money", "t_start_money")

    def saved_equipment(self) -> DataFrame:
        return self.round_state((ROUND_START,)).select("demo", "seq", "ct_saved", "t_saved")

    def equipment_value(self) -> DataFrame:
        return self.round_state((FREEZE_END,)).select("demo", "seq", "ct_equip_value", "t_equip_value")

    def survivors(self) -> DataFrame:
        return self.round_state((ROUND_END,)).select("demo", "seq", "ct_survivors", "t_survivors")

    def team_kda(self) -> DataFrame:
        return self.round_state((ROUND_END,)).select("demo", "seq", "ct_kills", "t_kills", "ct_deaths", "t_deaths", "ct_assists", "t_assists")

    def running_score(self) -> DataFrame:
        return self.round_state(()).select("demo", "seq", "round_number", "ct_score", "t_score")

    def round_results(self) -> DataFrame:
        """The 29-column round record at every live round end."""
        headers = self.headers.select("demo", "map")
        joined = self.round_state().join(self.round_tallies(), ["demo", "seq"]).join(headers, "demo", "left")
        return joined.withColumnRenamed("winner", "winning_faction").select(*ROUND_COLUMNS)

    def clutch_rounds(self) -> DataFrame:
        """Per player: rounds that their side won with them as its only survivor, and their kills in these rounds."""
        ends = self.round_ends.where(F.col("winner").isin(CT, T)).select("demo", "seq", "epoch", "winner")
        living = self.raw_states.join(ends, ["demo", "seq"]).dropDuplicates().where(F.col("alive") & (F.col("side") == F.col("winner")))
        alone = living.groupBy("demo", "seq", "epoch").agg(F.count("*").alias("n"), F.max("player_id").alias("player_id")).where(
            (F.col("n") == 1) & (F.col("player_id") != 0))
        kills = self.live(self.complete_kills().select("demo", "seq", "killer_id")).select(
            "demo", "epoch", F.col("killer_id").alias("player_id"), F.col("seq").alias("kill_seq"))
        rounds = alone.join(kills, ["demo", "epoch", "player_id"], "left").groupBy("demo", "seq", "player_id").agg(
            F.count_if(F.col("kill_seq") < F.col("seq")).alias("kills"))
        return rounds.groupBy("player_id").agg(F.count("*").alias("clutches"), F.sum("kills").alias("kills"))

    def economy_swing(self, full_buy: int = 20000) -> DataFrame:
        """Per demo: how often a team that lost with equipment worth ``full_buy`` or more wins the next round."""
        rounds = self.round_state((FREEZE_END,)).select("demo", "round_index", "winner", "ct_equip_value", "t_equip_value", "parity")
        following = rounds.select("demo", (F.col("round_index") - 1).alias("round_index"),
                                  F.col("winner").alias("next_winner"), F.col("parity").alias("next_parity"), F.lit(True).alias("followed"))
        ct_won, t_won = F.col("winner") == CT, F.col("winner") == T
        lost = F.col("followed") & ((ct_won & (F.col("t_equip_value") >= full_buy)) | (t_won & (F.col("ct_equip_value") >= full_buy)))
        # The losing team plays on the winner's side of this round if sides were swapped in between.
        decided = F.col("next_winner").isin(CT, T)
        swing = lost & decided & ((F.col("next_winner") == F.col("winner")) == (F.col("next_parity") != F.col("parity")))
        counted = rounds.join(following, ["demo", "round_index"], "left").groupBy("demo").agg(
            F.count_if(lost).alias("full_buy_losses"), F.count_if(swing).alias("swings"))
        return counted.withColumn("swing_pct", F.try_divide(F.col("swings") * 100.0, F.col("full_buy_losses")))

    # -- per-match outputs ----------------------------------------------------------

    def first_last_winner(self) -> DataFrame:
        """Per demo: the clan that won round 1 and the clan that won the last decided round."""
        ends = self.round_ends
        clan = (F.when(F.col("winner") == CT, F.coalesce(F.col("ct_clan"), F.lit("")))
                .when(F.col("winner") == T, F.coalesce(F.col("t_clan"), F.lit(""))))
        per_demo = ends.groupBy("demo").agg(
            F.max(F.when(F.col("round_index") == 1, clan)).alias("first"),
            F.max_by(clan, F.when(clan.isNotNull(), F.col("seq"))).alias("last"),
        )
        return self.extent.select("demo").join(per_demo, "demo", "left").select(
            "demo", F.coalesce("first", F.lit("")).alias("first_round_winner"), F.coalesce("last", F.lit("")).alias("last_round_winner")
        )

    def match_results(self) -> DataFrame:
        """One match record per header: header fields plus the two winning clans without spaces."""
        winners = self.first_last_winner()
        joined = self.headers.join(winners, "demo", "left")

        def clean(c: str) -> Column:
            return normalize_clan(F.coalesce(F.col(c), F.lit("")))

        return joined.select(
            "demo", "map", "end_time", "client_name", "network_protocol", "protocol", "signon_length", "playback_time",
            clean("first_round_winner").alias("first_round_winner"), clean("last_round_winner").alias("last_round_winner"),
        )

    def scoreboard(self) -> DataFrame:
        """Player standings at each live round end, ranked by kills within the side."""
        ends = self.round_ends.select("demo", "seq")
        rows = unique_states(self.raw_states).where(F.col("side").isin(CT, T)).join(ends, ["demo", "seq"], "left_semi")
        w = Window.partitionBy("demo", "seq", "side").orderBy(F.desc("kills"))
        return rows.select("demo", "seq", "slot", "player_id", "side", "kills", "deaths", "assists",
                           F.rank().over(w).cast("int").alias("rank"))
