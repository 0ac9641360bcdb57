"""The lines of every report and the zones on the radar, written out by hand. All documents are made up."""

from __future__ import annotations

import json

import numpy as np
import pytest

from matchlens.operators import spatial
from matchlens.plans import collection as jobs
from matchlens.plans import replays, reports
from matchlens.session import new_output_path
from tests.conftest import folder

CT, T = "CounterTerrorist", "Terrorist"


def rounds(*changes: dict) -> list[dict]:
    return [{"event": "roundResults", "demo": "d", "map": "DE_Dust2", "winningfaction": CT} | c for c in changes]


def matches(*winners: tuple[str, str]) -> list[dict]:
    return [{"event": "matchEnd", "demo": "d", "firstroundwinner": a, "lastroundwinner": b} for a, b in winners]


def kills(*points: tuple[float, float, float]) -> list[dict]:
    return [{"event": "kill", "demo": "d", "map": "de_dust2", "killedposition": "X:{};Y:{};Z:{}".format(*p)} for p in points]


@pytest.fixture
def report(spark):
    """The lines that a report returns over the given documents, which must be those that it writes."""

    def lines(job, bodies: list[dict], **settings) -> list[str]:
        path, out = new_output_path(spark, "tables"), new_output_path(spark, "report")
        rows = [(f"{i:03}", json.dumps(b)) for i, b in enumerate(bodies)]
        spark.createDataFrame(rows, "doc_id string, body string").write.parquet(f"{path}/event_docs.parquet")
        returned = sorted(map(tuple, job(spark, path, out=out, **settings).collect()))
        assert [n for n, _ in returned] == list(range(1, len(returned) + 1))
        assert [r.value for r in spark.read.text(out).collect()] == [line for _, line in returned]
        return [line for _, line in returned]

    return lines


def test_side_balance_report(report):
    bodies = rounds({}, {}, {"winningfaction": T}, {"map": "aim", "winningfaction": T}, {"winningfaction": "Spectate"})
    assert report(reports.side_balance_report, bodies) == ["aim: CT = 0.0, T = 100.0", "de_dust2: CT = 66.66666666666667, T = 33.333333333333336"]


def test_economy_report(report):
    values = [(9000, 5499), (5499, 9000), (8999, 5499), (1000, 9000)]
    bodies = rounds(*[{"ctequipvalue": a, "tequipvalue": b} for a, b in values], {"winningfaction": None, "ctequipvalue": 1, "tequipvalue": 1})
    assert report(reports.economy_report, bodies) == ["winEqualValue: 1", "winHighValue: 1", "winLowValue: 2"]


def test_first_round_report(report):
    won = "# of matches in which team that won first round won also the match: "
    lost = "# of matches in which team that won first round didn't win the match: "
    share = "% of who won first round won also the match: "
    assert report(reports.first_round_report, matches(("a", "a"), ("b", "a"), ("", ""))) == [won + "1", lost + "1", share + "50.0"]
    assert report(reports.first_round_report, matches(("a", "b"))) == [lost + "1", share + "0.0"]
    assert report(reports.first_round_report, matches(("", "b"))) == [share + "NaN"]


def test_walk_report(report):
    bodies = rounds({"twalk": 6000}, {"twalk": 12000000.5}, {"twalk": 5000}, {"twalk": "9000"}, {"map": "aim", "twalk": 5000.5})
    assert report(reports.walk_report, bodies) == ["aim: 5000.5  5000.5  5000.5", "de_dust2: 6000.0  6003000.25  1.20000005E7"]


def test_heat_zone_report(report):
    bodies = kills((1, 2, 3), (1, 2, 3), (-500, 0.5, 0))
    assert report(reports.heat_zone_report, bodies, map_name="DE_dust2") == [
        "Cluster centers:", " [-500.0,0.5,0.0]", " [1.0,2.0,3.0]", "Within Set Sum of Squared Errors = 0.0"]


def test_pattern_report(report):
    bodies = rounds({"ctequipment": "Knife-AWP-END-AWP-Glock-END", "tequipment": "Bomb-END"})
    assert report(reports.pattern_report, bodies, min_support=0.5) == ["[AWP]:  2", "[AWP,Glock]:  1", "[Glock]:  1"]


def test_legacy_zones_cover_all_maps(spark):
    path = new_output_path(spark, "tables")
    bodies = kills((0, 0, 0)) + [k | {"map": "aim"} for k in kills((900, 0, 0))]
    spark.createDataFrame([(str(i), json.dumps(b)) for i, b in enumerate(bodies)], "doc_id string, body string").write.parquet(f"{path}/event_docs.parquet")
    assert [tuple(r) for r in jobs.heat_zones_legacy(spark, path, map_name="aim").orderBy("zone").collect()] == [(0, 0.0, 0.0, 0.0), (1, 900.0, 0.0, 0.0)]
    assert [tuple(r) for r in jobs.heat_zones(spark, path, map_name="aim").collect()] == [(0, 900.0, 0.0, 0.0)]


def test_zones_on_the_radar(spark):
    centres = spark.createDataFrame([(0, -689.9311951711571, -469.7565391598533, 7.0)], "zone int, x double, y double, z double")
    calibration = spark.createDataFrame([("de_dust2", -3230.0, 1713.0, 5.0)], "map string, pos_x double, pos_y double, scale double")
    (row,) = spatial.heat_zones_on_radar(centres, calibration, "DE_Dust2").collect()
    assert (round(row["px"], 6), round(row["py"], 6)) == (508.013761, 436.551308)
    assert tuple(spatial.heat_zones_on_radar(centres, calibration, "aim").first()) == (0, None, None)


def test_grenade_zones_are_means_of_their_points(spark):
    path = folder("sf0.01")
    name = spark.read.parquet(f"{path}/demo_headers.parquet").where("map <> ''").selectExpr("lower(map) AS m").groupBy("m").count().orderBy("count", "m").collect()[-1]["m"]
    points = replays.extract_grenades(spark, path).where(f"lower(map) = '{name}'").collect()
    zones = replays.grenade_heat_zones(spark, path, map_name=name).collect()
    assert {z["event"] for z in zones} == {p["event"] for p in points} != set()
    for event in {z["event"] for z in zones}:
        centres = np.array([[z[c] for c in "xyz"] for z in sorted(zones, key=lambda z: z["zone"]) if z["event"] == event])
        own = np.array([tuple(p["pos"]) for p in points if p["event"] == event])
        nearest = ((own[:, None] - centres) ** 2).sum(2).argmin(1)
        assert np.allclose(centres, [own[nearest == i].mean(0) for i in range(len(centres))], atol=1.0)


def test_more_centres_than_one_block(spark):
    rng = np.random.default_rng(2)
    centres, points = rng.integers(0, 60, (2300, 3)).astype(float), rng.integers(0, 60, (200, 3)).astype(float)
    got = spatial.assign_points(
        spark.createDataFrame([(str(i), *p) for i, p in enumerate(points.tolist())], "doc_id string, x double, y double, z double"),
        spark.createDataFrame([(i, *c) for i, c in enumerate(centres.tolist())], "zone int, x double, y double, z double")).collect()
    distance = ((points[:, None] - centres) ** 2).sum(2)
    assert {r["doc_id"]: (r["zone"], r["dist2"]) for r in got} == {str(i): (int(d.argmin()), d.min()) for i, d in enumerate(distance)}
