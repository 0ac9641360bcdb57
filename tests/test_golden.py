"""Small hand-built cases at the thresholds and quirks of each analysis, in both modes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from matchlens.operators import analyses, mining, spatial
from matchlens.operators.replay import Replays
from matchlens.sources.collection import parse_collection

CT, T, DRAW = "CounterTerrorist", "Terrorist", "Spectate"


def collection(spark, bodies):
    docs = [(f"{i:024x}", b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return parse_collection(spark.createDataFrame(docs, "doc_id string, body string"))


def rounds_g1(spark):
    rows = [
        ("de_dust2", CT, 25000, 4000, 40000.5), ("DE_DUST2", T, 4000, 22000, 20000),
        ("de_dust2", T, 20000, 5000, 5000), ("de_dust2", CT, 4000, 7500, "9000"),
        ("de_dust2", DRAW, 10000, 1000, 5000.5), ("de_nuke", CT, 4000, 7501, 100),
    ]
    return collection(spark, [
        {"event": "roundResults", "map": m, "winningfaction": w, "ctequipvalue": c, "tequipvalue": t, "twalk": walk}
        for m, w, c, t, walk in rows
    ])


def as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_side_balance_both_modes(spark):
    docs = rounds_g1(spark)
    assert as_dict(analyses.side_balance(docs), "map", "ct_pct", "t_pct") == {"de_dust2": (50.0, 50.0), "de_nuke": (100.0, 0.0)}
    assert as_dict(analyses.side_balance(docs, legacy=True), "map", "ct_pct", "t_pct") == {"de_dust2": (60.0, 40.0), "de_nuke": (100.0, 0.0)}


def test_economy_both_modes(spark):
    docs = rounds_g1(spark)
    assert as_dict(analyses.economy_outcomes(docs), "outcome", "rounds") == {
        "winHighValue": (2,), "winLowValue": (2,), "winEqualValue": (1,)}
    assert as_dict(analyses.economy_outcomes(docs, legacy=True), "outcome", "rounds") == {
        "winHighValue": (1,), "winLowValue": (4,), "winEqualValue": (1,)}


def test_walk_stats_both_modes(spark):
    docs = rounds_g1(spark)
    stats = as_dict(analyses.walk_stats(docs), "map", "min_walk", "avg_walk", "max_walk")
    assert stats == {"de_dust2": (5000.5, pytest.approx(21667.0), 40000.5)}
    legacy = as_dict(analyses.walk_stats(docs, legacy=True), "map", "min_walk", "avg_walk", "max_walk")
    assert legacy["de_nuke"] == (None, None, None) and legacy["de_dust2"][0] == 5000.5


def test_first_round_conversion_both_modes(spark):
    docs = collection(spark, [{"event": "matchEnd", "firstroundwinner": f, "lastroundwinner": ll}
                              for f, ll in [("A", "A"), ("A", "B"), ("B", "A"), ("", "")]])
    d = analyses.first_round_conversion(docs).collect()[0]
    assert (d["matches"], d["converted"]) == (3, 1)
    d = analyses.first_round_conversion(docs, legacy=True).collect()[0]
    assert (d["matches"], d["converted"], d["pct"]) == (4, 2, 50.0)


def test_conversion_of_nothing_is_null(spark):
    d = analyses.first_round_conversion(collection(spark, [{"event": "kill"}])).collect()[0]
    assert (d["matches"], d["converted"], d["pct"]) == (0, 0, None)


def test_weapon_kills_order(spark):
    docs = collection(spark, [{"event": "kill", "killerweapon": w} for w in ["AK47", "AWP", "AK47", "Deagle"]] + [{"event": "kill"}])
    got = [(r["weapon"], r["kills"]) for r in analyses.weapon_kills(docs).collect()]
    assert got == [("AK47", 2), (None, 1), ("AWP", 1), ("Deagle", 1)]


BASKET_CASES = [
    ("Knife-AK47-Flash-Flash-END-Knife-Bomb-Glock-END", [["AK47", "Flash", "Flash1"], ["Glock"]], [["AK47", "Flash", "Flash1"]]),
    ("Flash-Flash-Flash-END", [["Flash", "Flash1"]], [["Flash", "Flash1"]]),
    ("Knife-END-AWP-Flash-END", [["empty"], ["AWP", "Flash1"]], [["empty"]]),
    ("END-END", [["empty"], ["empty"]], [["empty"]]),
    ("END", [["empty"]], []),
    ("", [], [["empty"]]),
]


@pytest.mark.parametrize("equipment,default,legacy", BASKET_CASES)
def test_baskets(spark, equipment, default, legacy):
    docs = collection(spark, [{"event": "roundResults", "winningfaction": CT, "ctequipment": equipment}])
    got = [r["items"] for r in mining.winning_baskets(docs).orderBy("player").collect()]
    assert got == default
    got = [r["items"] for r in mining.winning_baskets(docs, legacy=True).collect()]
    assert got == legacy


def test_radar_point(spark):
    cal = spark.createDataFrame([("de_test", -3230.0, 1713.0, 5.0)], "map string, pos_x double, pos_y double, scale double")
    docs = collection(spark, [{"event": "kill", "map": "DE_TEST", "killedposition": "X:-689.9311951711571;Y:-469.7565391598533;Z:0"}])
    r = spatial.radar_pixels(docs, cal).collect()[0]
    assert (round(r["px"], 6), round(r["py"], 6)) == (508.013761, 436.551308)


EVENT_SCHEMA = ("demo string, seq long, kind string, killer_id long, victim_id long, weapon string, winner string, "
                "ct_clan string, t_clan string")


def replay_of(spark, kinds, extra=None):
    """A made-up replay: one event per kind in order, seq 10, 20, ..."""
    extra = extra or {}
    rows = []
    for i, k in enumerate(kinds):
        e = extra.get(i, {})
        rows.append(("d", (i + 1) * 10, k, e.get("killer"), e.get("victim", 1), e.get("weapon", "AK47"), e.get("winner"), "A", "B"))
    events = spark.createDataFrame(rows, EVENT_SCHEMA).withColumns({
        "killer_pos": F.lit(None).cast("struct<x:double,y:double,z:double>"),
        "victim_pos": F.lit(None).cast("struct<x:double,y:double,z:double>"),
        "headshot": F.lit(False), "penetrated": F.lit(0),
    })
    return Replays(events)


@pytest.mark.parametrize("ends,live", [
    ((0, 3, 30), 2), ((0, 30, 2), 1), ((0, 16, 5), 2), ((0, 17, 5), 1), ((0, 16, 0), 2), ((20, 30), 0), ((5,), 0),
])
def test_live_segment(spark, ends, live):
    kinds = []
    for i, n in enumerate(ends):
        if i > 0:
            kinds.append("match_started")
        kinds += ["round_end"] * n
    assert replay_of(spark, kinds).live_segment.collect()[0]["segment"] == live


def test_running_score(spark):
    winners = [CT, CT, T, CT, DRAW, T]
    kinds, extra = ["match_started"], {}
    for i, w in enumerate(winners):
        kinds.append("round_start")
        if i == 2:
            kinds.append("last_round_half")
        extra[len(kinds)] = {"winner": w}
        kinds.append("round_end")
    r = replay_of(spark, kinds, extra)
    rows = r.running_score().orderBy("seq").collect()
    assert [(x["ct_score"], x["t_score"]) for x in rows] == [(1, 0), (2, 0), (2, 1), (2, 2), (2, 2), (2, 3)]
    assert [x["round_number"] for x in rows] == [1, 2, 3, 4, 4, 5]


def test_bomb_counts_accumulate_within_epoch(spark):
    r = replay_of(spark, ["match_started", "round_start", "bomb_planted", "round_end", "bomb_planted", "round_end"])
    assert [x["plants"] for x in r.bomb_counts().orderBy("seq").collect()] == [1, 2]


def test_top_fragger_tie_goes_to_first_kill(spark):
    kinds = ["match_started", "round_start"] + ["player_killed"] * 4 + ["round_end"]
    extra = {2: {"killer": 7}, 3: {"killer": 3}, 4: {"killer": 3}, 5: {"killer": 7, "victim": None}}
    got = replay_of(spark, kinds, extra).top_fragger().collect()[0]
    assert (got["top_fragger_id"], got["top_fragger_kills"]) == (7, 2)


def test_kill_without_victim_has_no_record_but_counts(spark):
    kinds = ["match_started", "round_start", "player_killed", "round_end"]
    r = replay_of(spark, kinds, {2: {"killer": 5, "victim": None}})
    r.headers = spark.createDataFrame([("d", "de_x", 1.0 / 64)], "demo string, map string, tick_time double")
    assert r.extract_kills().count() == 0
    assert r.top_fragger().collect()[0]["top_fragger_id"] == 5


def test_round_without_freeze_end_carries_equipment(spark):
    events = spark.createDataFrame([
        ("d", 10, "match_started"), ("d", 20, "round_start"), ("d", 30, "freezetime_ended"), ("d", 40, "round_end"),
        ("d", 50, "round_start"), ("d", 60, "round_end"),
    ], "demo string, seq long, kind string").withColumns({c: F.lit(None).cast(t) for c, t in [
        ("killer_id", "long"), ("victim_id", "long"), ("weapon", "string"), ("winner", "string"), ("ct_clan", "string"), ("t_clan", "string")]})
    states = spark.createDataFrame([
        ("d", 30, 0, 1, CT, True, 800, 4000, ["Knife", "USP"], (0.0, 0.0, 0.0), 0, 0, 0),
        ("d", 30, 5, 2, T, True, 800, 3000, ["Knife", "Glock", "Bomb"], (0.0, 0.0, 0.0), 0, 0, 0),
    ], "demo string, seq long, slot int, player_id long, side string, alive boolean, money int, equip_value int, "
       "weapons array<string>, velocity struct<x:double,y:double,z:double>, kills int, deaths int, assists int")
    headers = spark.createDataFrame([("d", "de_x", 1.0 / 64)], "demo string, map string, tick_time double")
    r = Replays(events, states, headers)
    eq = [(x["ct_equip_value"], x["t_equip_value"]) for x in r.equipment_value().orderBy("seq").collect()]
    assert eq == [(4000, 3000), (4000, 3000)]
    kits = [(x["ct_equipment"], x["t_equipment"]) for x in r.round_loadouts().orderBy("seq").collect()]
    assert kits == [("Knife-USP-END", "Knife-Glock-Bomb-END"), ("", "")]
