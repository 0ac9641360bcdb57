"""Player ratings, rounds played well and clan standings, against plain loops. Duels and rounds in code are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from matchlens.operators.clans import clan_matches
from matchlens.operators.players import player_name_history, player_ratings
from matchlens.plans import replays
from tests.conftest import folder

DATA = "sf0.001"
SIDES = ("CounterTerrorist", "Terrorist")


@pytest.fixture(scope="module")
def rounds(spark):
    """Per live round end: its row, and the kills, or kills and bomb plants, since its round start."""
    path = folder(DATA)
    events = {(r["demo"], r["seq"]): r for r in spark.read.parquet(f"{path}/game_events.parquet").collect()}
    live = sorted(replays.round_epochs(spark, path).collect(), key=lambda r: (r["demo"], r["seq"]))
    found = {"kills": [], "moves": []}
    for end in live:
        if end["kind"] == "round_end":
            moves = [events[r["demo"], r["seq"]] for r in live if r["kind"] in ("player_killed", "bomb_planted")
                     and (r["demo"], r["epoch"]) == (end["demo"], end["epoch"]) and r["seq"] < end["seq"]]
            found["moves"].append((events[end["demo"], end["seq"]], moves))
            found["kills"].append((events[end["demo"], end["seq"]], [e for e in moves if e["kind"] == "player_killed"]))
    return found


def test_player_kast(spark, rounds):
    path = folder(DATA)
    present = defaultdict(dict)
    for r in spark.read.parquet(f"{path}/player_states.parquet").collect():
        if r["side"] in SIDES and r["player_id"]:
            own = present[r["demo"], r["seq"]]
            own[r["player_id"]] = own.get(r["player_id"], False) or r["alive"]
    played, good = Counter(), Counter()
    for end, kills in rounds["kills"]:
        hits = [k for k in kills if k["killer_side"] and k["victim_side"] and k["killer_side"] != k["victim_side"]]
        credited = {k["killer_id"] for k in hits} | {k["assister_id"] for k in hits}
        for h in hits:
            for g in hits:
                if (g["seq"] > h["seq"] and g["ts"] - h["ts"] <= timedelta(seconds=5) and g["victim_id"] is not None
                        and g["victim_id"] == h["killer_id"] and g["killer_side"] == h["victim_side"]):
                    credited.add(h["victim_id"])
        for player, alive in present[end["demo"], end["seq"]].items():
            played[player] += 1
            good[player] += alive or player in credited
    got = {r["player_id"]: (r["rounds"], r["kast_rounds"], r["kast_pct"]) for r in replays.player_kast(spark, path).collect()}
    assert got == {p: (n, good[p], 100.0 * good[p] / n) for p, n in played.items()}
    assert any(good[p] < n for p, n in played.items())


def test_one_duel(spark):
    got = player_ratings(spark.createDataFrame([(1, 2, 1)], "winner long, loser long, n long"), tolerance=1e-6).collect()
    assert {r["player_id"]: (r["wins"], r["losses"], round(r["rating"], 4)) for r in got} == {1: (1, 0, 1.6956), 2: (0, 1, 0.5898)}


def test_ratings_solve_their_equations(spark):
    """Strong, weak, unbeaten and far-apart players: each must have won as often as its rating says."""
    rng = random.Random(3)
    strength = {p: rng.lognormvariate(0, 1.2) for p in range(30)}
    won = Counter()
    for _ in range(4000):
        a, b = rng.sample(range(30), 2)
        if (a < 15) == (b < 15) or rng.random() < 0.02:
            won[(a, b) if rng.random() < strength[a] / (strength[a] + strength[b]) else (b, a)] += 1
    won[99, 3] = 4
    got = {r["player_id"]: r for r in player_ratings(
        spark.createDataFrame([(w, x, n) for (w, x), n in won.items()], "winner long, loser long, n long"), tolerance=1e-5).collect()}
    for player, row in got.items():
        r = row["rating"]
        expected = 2 * r / (r + 1) + sum(n * r / (r + got[w if x == player else x]["rating"]) for (w, x), n in won.items() if player in (w, x))
        assert row["wins"] == sum(n for (w, _), n in won.items() if w == player)
        assert row["losses"] == sum(n for (_, x), n in won.items() if x == player)
        assert row["wins"] + 1 == pytest.approx(expected, abs=1e-3)


def test_duels_are_live_kills_of_the_other_side(spark):
    path = folder(DATA)
    live = {(r["demo"], r["seq"]) for r in replays.live_events(spark, path).collect()}
    events = {(r["demo"], r["seq"]): r for r in spark.read.parquet(f"{path}/game_events.parquet").collect()}
    wins, losses = Counter(), Counter()
    for key in live:
        e = events[key]
        if e["killer_id"] and e["victim_id"] and e["killer_id"] != e["victim_id"] and {e["killer_side"], e["victim_side"]} == set(SIDES):
            wins[e["killer_id"]] += 1
            losses[e["victim_id"]] += 1
    got = {r["player_id"]: (r["wins"], r["losses"]) for r in replays.player_ratings(spark, path).collect()}
    assert got == {p: (wins[p], losses[p]) for p in wins | losses}


def test_clan_standings(spark):
    path = folder("sf0.01")
    live = {(r["demo"], r["seq"]) for r in replays.live_events(spark, path).where("kind = 'round_end'").collect()}
    ends = {(r["demo"], r["seq"]): r for r in spark.read.parquet(f"{path}/game_events.parquet").where("kind = 'round_end'").collect()}
    table, last = defaultdict(lambda: [set(), 0, 0, 0]), {}
    for key in sorted(live):
        e = ends[key]
        clans = [(e[c] or "").replace(" ", "") for c in ("ct_clan", "t_clan")]
        for clan, side in zip(clans, SIDES):
            if clan:
                table[clan][0].add(e["demo"])
                table[clan][2] += e["winner"] == side
                table[clan][3] += e["winner"] in SIDES and e["winner"] != side
        if e["winner"] in SIDES:
            last[e["demo"]] = clans[SIDES.index(e["winner"])]
    for clan in last.values():
        if clan:
            table[clan][1] += 1
    got = {r["clan"]: (r["matches"], r["matches_won"], r["rounds_won"], r["rounds_lost"]) for r in replays.clan_standings(spark, path).collect()}
    assert got == {c: (len(d), *rest) for c, (d, *rest) in table.items()}


def test_player_impact(spark, rounds):
    decided = [(end["winner"], sorted(own, key=lambda e: e["seq"])) for end, own in rounds["moves"] if end["winner"] in SIDES]

    def walk(moves):
        dead, planted = {s: 0 for s in SIDES}, False
        yield None, (0, 0, False)
        for e in moves:
            if e["kind"] == "bomb_planted":
                planted = True
            elif e["victim_side"] in SIDES:
                dead[e["victim_side"]] += 1
            yield e, (*dead.values(), planted)

    reached, won = Counter(), Counter()
    for winner, moves in decided:
        for state in {s for _, s in walk(moves)}:
            reached[state] += 1
            won[state] += winner == SIDES[0]
    table = defaultdict(lambda: [0, 0, 0.0])
    for _, moves in decided:
        before = (0, 0, False)
        for e, after in walk(moves):
            if e and e["kind"] == "player_killed" and {e["killer_side"], e["victim_side"]} == set(SIDES):
                value = won[after] / reached[after] - won[before] / reached[before]
                value = value if e["killer_side"] == SIDES[0] else -value
                for i, role, gain in ((0, "killer_id", value), (1, "victim_id", -value)):
                    if e[role]:
                        table[e[role]][i] += 1
                        table[e[role]][2] += gain
            before = after
    got = {r["player_id"]: (r["kills"], r["deaths"], pytest.approx(r["impact"], abs=2e-6)) for r in replays.player_impact(spark, folder(DATA)).collect()}
    assert {p: tuple(v) for p, v in table.items()} == got


def test_player_name_history(spark):
    """Players here change names, share moments and take up old names again."""
    rng, rows = random.Random(8), []
    for seq in range(300):
        row = {"demo": "d", "seq": seq, "kind": rng.choice(["player_killed"] * 9 + ["round_end"]), "ts": datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(150))}
        for role in ("killer", "victim", "assister"):
            row |= {f"{role}_id": rng.choice([None, 0, 1, 2, 3]), f"{role}_name": rng.choice([None, "", "a", "A", "\uff21"])}
        rows.append(row)
    kinds = ", ".join(f"{r}_id long, {r}_name string" for r in ("killer", "victim", "assister"))
    events = spark.createDataFrame([tuple(r.values()) for r in rows + rows[:9]], f"demo string, seq long, kind string, ts timestamp, {kinds}")
    seen = defaultdict(dict)
    for r in rows:
        for role in ("killer", "victim", "assister"):
            if r["kind"] == "player_killed" and r[f"{role}_id"] and r[f"{role}_name"] is not None:
                own = seen[r[f"{role}_id"]]
                own[r["ts"]] = min(own.get(r["ts"], r[f"{role}_name"]), r[f"{role}_name"])
    want = []
    for player, names in seen.items():
        starts = [(t, n) for (t, n), before in zip(sorted(names.items()), [None, *[n for _, n in sorted(names.items())]]) if n != before]
        want += [(player, n, t, until) for (t, n), until in zip(starts, [t for t, _ in starts[1:]] + [None])]
    got = [tuple(r) for r in player_name_history(events).collect()]
    assert sorted(got, key=lambda r: (r[0], r[2])) == sorted(want, key=lambda r: (r[0], r[2]))


def test_match_form(spark):
    path = folder("sf0.01")
    events = spark.read.parquet(f"{path}/game_events.parquet")
    times = {r["demo"]: (r["a"], r["b"]) for r in events.groupBy("demo").agg(F.min("ts").alias("a"), F.max("ts").alias("b")).collect()}
    maps = {r["demo"]: r["map"].lower() for r in spark.read.parquet(f"{path}/demo_headers.parquet").collect()}
    played = {(r["demo"], r["clan"]): r["won"] for r in clan_matches(replays.replays(spark, path)).collect()}
    want = {}
    for demo, clan in played:
        past = [d for d, c in played if c == clan and times[d][1] < times[demo][0]]
        same_map = [d for d in past if maps.get(demo) and maps.get(d) == maps[demo]]
        met = [d for d in past if any((d, c) in played for e, c in played if e == demo and c != clan)]
        want[demo, clan] = tuple(x for own in (past, same_map, met) for x in (len(own), sum(played[d, clan] for d in own)))
    got = {(r["demo"], r["clan"]): tuple(r)[2:] for r in replays.match_form(spark, path).collect()}
    assert got == want
    assert any(w[4] for w in want.values()) or len(want) < 10
