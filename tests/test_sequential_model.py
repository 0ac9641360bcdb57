"""Replay extraction against a sequential model: events folded one by one in seq order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from matchlens.operators.replay import Replays

CT, T = "CounterTerrorist", "Terrorist"
KINDS = ["round_start", "freezetime_ended", "tick_done", "player_killed", "bomb_planted", "bomb_defused",
         "last_round_half", "round_end", "smoke"]


def random_demo(rng: random.Random, name: str) -> list[tuple]:
    """A made-up replay: warm-up, restarts, missing round starts, stray kills after round ends."""
    rows, seq = [], 0
    for _segment in range(rng.randint(1, 3)):
        if rows or rng.random() < 0.8:
            seq += rng.randint(1, 5)
            rows.append((name, seq, "match_started", None, None, None))
        for _ in range(rng.randint(0, 20)):
            if rng.random() < 0.85:
                seq += rng.randint(1, 5)
                rows.append((name, seq, "round_start", None, None, None))
            for _ in range(rng.randint(0, 6)):
                kind = rng.choice(KINDS[1:7] + ["player_killed"] * 3)
                seq += rng.randint(1, 5)
                killer = rng.choice([None, 0, 1, 2, 3]) if kind == "player_killed" else None
                rows.append((name, seq, kind, killer, None, None))
            seq += rng.randint(1, 5)
            winner = rng.choice([CT, T, "Spectate", None])
            rows.append((name, seq, "round_end", None, winner, rng.choice(["A", "B", None])))
    return rows


def model(rows: list[tuple], max_restart: int = 16):
    """Per round end: (plants, defuses, top fragger, top kills, ct score, t score) by the stated rules."""
    events = sorted(set(rows), key=lambda r: r[1])
    segment, per_segment = 0, {0: 0}
    seg_of = []
    for e in events:
        if e[2] == "match_started":
            segment += 1
            per_segment[segment] = 0
        if e[2] == "round_end":
            per_segment[segment] += 1
        seg_of.append(segment)
    long = [s for s in sorted(per_segment) if per_segment[s] > max_restart]
    live = long[0] if long else segment
    out = {}
    plants = defuses = 0
    kills, first = {}, {}
    half_pending, parity, a, b = False, 0, 0, 0
    for e, s in zip(events, seg_of):
        if s != live:
            continue
        kind = e[2]
        if kind == "round_start":
            plants = defuses = 0
            kills, first = {}, {}
        elif kind == "bomb_planted":
            plants += 1
        elif kind == "bomb_defused":
            defuses += 1
        elif kind == "player_killed" and e[3] is not None:
            kills[e[3]] = kills.get(e[3], 0) + 1
            first.setdefault(e[3], e[1])
        elif kind == "last_round_half":
            half_pending = True
        elif kind == "round_end":
            winner = e[4]
            a_side = CT if parity == 0 else T
            if winner in (CT, T):
                if winner == a_side:
                    a += 1
                else:
                    b += 1
            ct, t = (a, b) if parity == 0 else (b, a)
            if kills:
                top = min(kills, key=lambda k: (-kills[k], first[k]))
                tf = (top, kills[top])
            else:
                tf = (0, 0)
            out[e[1]] = (plants, defuses, tf[0], tf[1], ct, t)
            if half_pending:
                parity = 1 - parity
                half_pending = False
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_extraction_equals_sequential_model(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(6):
        rows += random_demo(rng, f"demo{i}")
    delivered = rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(delivered)
    events = spark.createDataFrame(delivered, "demo string, seq long, kind string, killer_id long, winner string, ct_clan string")
    events = events.withColumns({"victim_id": F.lit(None).cast("long"), "weapon": F.lit(None).cast("string"),
                                 "t_clan": F.lit("B")}).repartition(4)
    r = Replays(events)
    bombs = {(x["demo"], x["seq"]): (x["plants"], x["defuses"]) for x in r.bomb_counts().collect()}
    tops = {(x["demo"], x["seq"]): (x["top_fragger_id"], x["top_fragger_kills"]) for x in r.top_fragger().collect()}
    scores = {(x["demo"], x["seq"]): (x["ct_score"], x["t_score"]) for x in r.running_score().collect()}
    want = {}
    for i in range(6):
        for seq, v in model([x for x in rows if x[0] == f"demo{i}"]).items():
            want[(f"demo{i}", seq)] = v
    got = {k: bombs[k] + tops[k] + scores[k] for k in bombs}
    assert got == want
