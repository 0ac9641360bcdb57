"""Clutches, economy swings and the quarantine of events, against plain loops over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from matchlens.operators.replay import Replays
from matchlens.plans import replays
from matchlens.session import new_output_path
from tests.conftest import folder, rows_of

DATA = "sf0.001"
SIDES = ("CounterTerrorist", "Terrorist")


def test_clutch_rounds(spark):
    path = folder(DATA)
    epochs = {(r["demo"], r["seq"]): r["epoch"] for r in replays.round_epochs(spark, path).collect()}
    rounds = replays.round_results(spark, path).collect()
    kills = replays.extract_kills(spark, path).collect()
    living = defaultdict(set)
    for r in spark.read.parquet(f"{path}/player_states.parquet").where("alive").collect():
        living[r["demo"], r["seq"], r["side"]].add(str(r.asDict()))
        living[r["demo"], r["seq"], r["side"], "ids"].add(r["player_id"])
    clutches, scored = Counter(), Counter()
    for r in rounds:
        key = (r["demo"], r["seq"], r["winning_faction"])
        if r["winning_faction"] not in SIDES or len(living[key]) != 1:
            continue
        (player,) = living[(*key, "ids")]
        if player:
            clutches[player] += 1
            scored[player] += sum(
                k["demo"] == r["demo"] and k["seq"] < r["seq"] and k["killer_id"] == player
                and epochs[k["demo"], k["seq"]] == epochs[r["demo"], r["seq"]] for k in kills)
    got = {r["player_id"]: (r["clutches"], r["kills"]) for r in replays.clutch_rounds(spark, path).collect()}
    assert got == {p: (n, scored[p]) for p, n in clutches.items()}


def test_economy_swing(spark):
    path = folder("sf0.01")
    rounds = defaultdict(list)
    for r in replays.round_results(spark, path).collect():
        rounds[r["demo"]].append(r)
    halves = defaultdict(list)
    for r in replays.live_events(spark, path).where("kind = 'last_round_half'").collect():
        halves[r["demo"]].append(r["seq"])
    want = {}
    for demo, own in rounds.items():
        own.sort(key=lambda r: r["seq"])
        losses = swings = 0
        before = -1
        for r, following in zip(own, own[1:]):
            swapped = any(before < h < r["seq"] for h in halves[demo])
            before = r["seq"]
            if r["winning_faction"] not in SIDES:
                continue
            loser = SIDES[1 - SIDES.index(r["winning_faction"])]
            if r["ct_equip_value" if loser == SIDES[0] else "t_equip_value"] >= 20000:
                losses += 1
                swings += following["winning_faction"] == (r["winning_faction"] if swapped else loser)
        want[demo] = (losses, swings)
    got = {r["demo"]: (r["full_buy_losses"], r["swings"]) for r in replays.round_economy_swing(spark, path).collect()}
    assert got == want
    assert sum(n for n, _ in want.values()) > 0


def test_clean_and_quarantined_events_are_all_events(spark):
    path, out = folder("sf0.01"), new_output_path(spark, "validated")
    issues = replays.validate_game_events(spark, path, out).collect()
    clean, apart = (rows_of(spark.read.parquet(f"{out}/{name}")) for name in ("clean", "quarantine"))
    events = rows_of(spark.read.parquet(f"{path}/game_events.parquet"))
    assert Counter(clean) + Counter(apart) == Counter(events)
    faulty = {(r["demo"], r["seq"]) for r in issues if r["issue"] != "repeated"}
    assert {r[:2] for r in clean} == {r[:2] for r in events} - faulty
    assert len({r[:2] for r in clean}) == len(clean)


def test_top_fragger_reads_no_snapshots(spark):
    path = folder(DATA)
    events, headers = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("game_events", "demo_headers"))
    without = Replays(events, None, headers).top_fragger()
    assert sorted(rows_of(without)) == sorted(rows_of(replays.top_fragger(spark, path)))
