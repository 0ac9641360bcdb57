"""Clustering, pattern mining, sketches and the round model against brute-force answers."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators import mining, spatial
from matchlens.plans import collection, predict
from matchlens.sources.collection import parse_collection, read_event_collection
from tests.conftest import folder

DATA = "sf0.01"


def brute_patterns(baskets, min_support):
    counts = Counter()
    for items in baskets:
        for r in range(1, len(items) + 1):
            for subset in itertools.combinations(sorted(items), r):
                counts[subset] += 1
    need = math.ceil(min_support * len(baskets))
    return {k: v for k, v in counts.items() if v >= need}


@pytest.mark.parametrize("legacy", [False, True])
def test_patterns_equal_subset_counts(spark, legacy):
    docs = read_event_collection(spark, folder(DATA))
    baskets = mining.winning_baskets(docs, legacy=legacy)
    want = brute_patterns([r["items"] for r in baskets.collect()], 0.1)
    got = {tuple(r["items"]): r["freq"] for r in mining.winning_patterns(baskets, 0.1).collect()}
    assert got == want
    order = [(r["freq"], r["items"]) for r in mining.winning_patterns(baskets, 0.1).collect()]
    assert order == sorted(order, key=lambda t: (-t[0], t[1]))


def test_heat_zones_are_fixed_points(spark):
    docs = read_event_collection(spark, folder(DATA))
    pts = np.array([(r["x"], r["y"], r["z"]) for r in spatial.victim_points(docs, "de_dust2").collect()])
    centres = collection.heat_zones(spark, folder(DATA)).orderBy("zone").collect()
    c = np.array([(r["x"], r["y"], r["z"]) for r in centres])
    assert 1 <= len(c) <= 10
    assert [tuple(x) for x in c] == sorted(tuple(x) for x in c)
    nearest = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for z in range(len(c)):
        members = pts[nearest == z]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), c[z], atol=1e-3)


def test_assign_zones_and_cost_against_numpy(spark):
    path = folder(DATA)
    docs = read_event_collection(spark, path)
    centres = spark.createDataFrame([(0, 0.0, 0.0, 0.0), (1, 1000.0, -500.0, 0.0), (2, -1500.0, 800.0, 50.0)],
                                    "zone int, x double, y double, z double")
    got = {r["doc_id"]: (r["zone"], r["dist2"]) for r in spatial.assign_zones(docs, centres, None).collect()}
    pts = spatial.victim_points(docs, None).collect()
    c = np.array([(0.0, 0.0, 0.0), (1000.0, -500.0, 0.0), (-1500.0, 800.0, 50.0)])
    total = 0.0
    for r in pts:
        d = ((c - np.array([r["x"], r["y"], r["z"]])) ** 2).sum(axis=1)
        assert got[r["doc_id"]][0] == int(d.argmin())
        assert got[r["doc_id"]][1] == pytest.approx(d.min())
        total += d.min()
    cost = spatial.heat_zone_cost(docs, centres, None).collect()[0]["wssse"]
    assert cost == pytest.approx(total)
    empty = spark.createDataFrame([], "zone int, x double, y double, z double")
    assert spatial.heat_zone_cost(docs, empty, None).collect()[0]["wssse"] is None
    assert spatial.heat_zone_cost(docs, centres, "no_such_map").collect()[0]["wssse"] == 0.0


def test_victim_points_parse_each_body_a_few_times_at_most(spark):
    # Made up for the test: places that can be read, and others.
    good = {"X:1;Y:-2.5;Z:3e2": (1.0, -2.5, 300.0), "a:1;b:2;c:3;d:x": (1.0, 2.0, 3.0), ":.5;:1.;:+2": (0.5, 1.0, 2.0)}
    bad = ["", "X:1;Y:2", "X:1;Y:2;Z", "X:1;Y:;Z:3", "X:NaN;Y:2;Z:3", "X:1;Y:1e999;Z:3", "X:1:2;Y:2;Z:3", "X: 1;Y:2;Z:3", None, 7]
    kills = [{"event": "kill", "map": name, "killedposition": p} for name in ("Aim", "other", None) for p in (*good, *bad)]
    bodies = [json.dumps(k) for k in [*kills, {"event": "kill", "map": "aim"}]]
    docs = parse_collection(spark.createDataFrame([(str(i), b) for i, b in enumerate([*bodies, "[]", None])], "doc_id string, body string"))
    points = spatial.victim_points(docs, "AIM")
    assert [tuple(r) for r in points.orderBy("doc_id").collect()] == [(str(i), *xyz) for i, xyz in enumerate(good.values())]
    assert spatial.victim_points(docs, None).count() == 3 * len(good)
    assert points._jdf.queryExecution().optimizedPlan().toString().count("from_json") < 15


def test_a_model_and_its_cost_parse_the_kills_once(spark, monkeypatch, tmp_path):
    plans = []
    for name, at in (("kmeans_centres", 1), ("assign_points", 0)):
        def seen(*args, run=getattr(spatial, name), at=at):
            plans.append(args[at]._jdf.queryExecution().withCachedData().toString())
            return run(*args)
        monkeypatch.setattr(spatial, name, seen)
    # Made up for the test: twelve places on a line, one of them twice, and kills without a readable place.
    places = [f"X:{x}00;Y:0;Z:0" for x in (*range(12), 11)] + ["X:1;Y:2", None]
    bodies = [json.dumps({"event": "kill", "map": "Aim", "killedposition": p}) for p in places]
    spark.createDataFrame([(str(i), b) for i, b in enumerate([*bodies, "[]"])], "doc_id string, body string").write.parquet(f"{tmp_path}/event_docs.parquet")
    (row,) = collection.heat_zone_cost(spark, str(tmp_path), "aim").collect()
    assert len(plans) == 2 and all(p.startswith("InMemoryRelation") for p in plans)
    centres = spatial.heat_zones(spark, read_event_collection(spark, str(tmp_path)), "aim")
    assert row.asDict() == {"wssse": pytest.approx(collection.heat_zone_cost(spark, str(tmp_path), "aim", centres).first()["wssse"])}
    assert row["wssse"] > 0
    assert collection.heat_zone_cost(spark, str(tmp_path), "no_such_map").schema.simpleString() == "struct<wssse:double>"


def test_quartiles_within_rank_error(spark):
    docs = read_event_collection(spark, folder("sf0.1"))
    got = {r["map"]: r for r in collection.walk_quantiles(spark, folder("sf0.1")).collect()}
    walks = docs.where((F.col("event") == "roundResults") & (F.col("twalk") > 5000) & (F.col("map") != ""))
    per_map = {}
    for r in walks.select(F.lower("map").alias("m"), "twalk").collect():
        per_map.setdefault(r["m"], []).append(r["twalk"])
    assert set(per_map) == set(got)
    for m, values in per_map.items():
        values.sort()
        n = len(values)
        assert got[m]["rounds"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got[m][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_players_within_error(spark):
    docs = read_event_collection(spark, folder("sf0.1"))
    got = {r["map"]: r for r in collection.distinct_players_per_map(spark, folder("sf0.1")).collect()}
    kills = docs.where(F.col("event") == "kill").select(F.lower("map").alias("m"), "killerid", "killedid").collect()
    exact = {}
    for r in kills:
        s = exact.setdefault(r["m"], set())
        s.update(x for x in (r["killerid"], r["killedid"]) if x not in (None, 0))
    for m, ids in exact.items():
        n = len(ids)
        assert abs(got[m]["players"] - n) <= (2 if n < 40 else 0.05 * n)


def test_every_decided_round_is_predicted_once(spark):
    decided = read_event_collection(spark, folder("sf0.001")).where("event = 'roundResults' and winningfaction in ('CounterTerrorist', 'Terrorist')")
    got = [r["doc_id"] for r in predict.round_win_predictor(spark, folder("sf0.001")).collect()]
    assert sorted(got) == sorted(r["doc_id"] for r in decided.collect())


def test_round_model_learns_a_known_signal(spark):
    """Made-up rounds that the richer side wins nine times out of ten."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        ct, t = rng.randrange(5000, 30000), rng.randrange(5000, 30000)
        richer_wins = rng.random() < 0.9
        winner = "CounterTerrorist" if (ct > t) == richer_wins else "Terrorist"
        rows.append((str(i), f"demo{i % 40}", "roundResults", winner, ct, t, 800, 800, 0, 0, 6000.0, 6000.0))
    schema = "doc_id string, demo string, event string, winningfaction string, " + ", ".join(f"{c} double" for c in predict.FEATURES)
    rows = [(*r[:4], *map(float, r[4:])) for r in rows]
    scored = predict.predict_rounds(predict.round_features(spark.createDataFrame(rows, schema)).cache()).collect()
    assert len(scored) == 600
    accuracy = sum(r["winner"] == r["predicted"] for r in scored) / len(scored)
    majority = max(Counter(r["winner"] for r in scored).values()) / len(scored)
    assert accuracy > majority + 0.2
