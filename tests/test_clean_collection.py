"""Records loaded twice, item win rates and rounds without a winner. All documents in code are made up."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from matchlens.operators import analyses, mining
from matchlens.operators.duplicates import distinct_records
from matchlens.plans import collection as jobs
from matchlens.plans import records, refresh
from matchlens.session import new_output_path
from matchlens.sources import record_files
from matchlens.sources.collection import parse_collection
from tests.conftest import folder

ROUND = {"event": "roundResults", "demo": "d", "map": "m", "roundnumber": 1}
KILL = {"event": "kill", "demo": "d", "map": "m", "killerid": 1, "killedid": 0}
HERE, THERE = "X:1;Y:2;Z:3", "X:1;Y:2;Z:4.5"


def typed(spark, bodies: list):
    rows = [(f"{i:03}", b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return parse_collection(spark.createDataFrame(rows, "doc_id string, body string"))


def kept(spark, *bodies) -> list[int]:
    return sorted(int(r["doc_id"]) for r in distinct_records(typed(spark, list(bodies))).collect())


def test_rounds_keep_a_numeric_walk(spark):
    assert kept(spark, ROUND, ROUND | {"twalk": "9000"}, ROUND | {"twalk": 9000}, ROUND | {"twalk": 9000.5}, ROUND | {"ctwalk": 1}) == [2, 4]
    assert kept(spark, ROUND | {"twalk": "1"}, dict(reversed(ROUND.items())), ROUND | {"roundnumber": None}) == [0, 2]


def test_kills_keep_one_document_per_readable_position(spark):
    at = [KILL | {"killedposition": p} for p in ("X:;Y:2;Z:3", HERE, HERE, THERE, None, "X:NaN;Y:1;Z:1")]
    assert kept(spark, *at) == [1, 3]
    assert kept(spark, at[0], KILL, at[4], at[5]) == [0]


def test_other_documents_all_stay(spark):
    match = {"event": "matchEnd", "demo": "d"}
    assert kept(spark, match, match, {"event": "x"}, {"event": "x"}, {}, {}, "no object", "no object", "{ \"demo\":\"d\" ,\"event\":\"matchEnd\"}") == [0, 2, 3, 4, 5, 6, 7]


def test_copies_of_a_collection_go(spark):
    twice, out, again = (new_output_path(spark, "clean") for _ in range(3))
    once = spark.read.parquet(f"{folder('sf0.01')}/event_docs.parquet").select("doc_id", "body")
    copies = once.select(F.concat(F.lit("z"), "doc_id"), "body")
    once.union(copies).write.parquet(f"{twice}/event_docs.parquet")
    first = {r["doc_id"] for r in jobs.deduplicate_collection(spark, twice, out).collect()}
    bodies = {r["doc_id"]: r["body"] for r in once.union(copies).collect()}
    clean, removed = ({r["doc_id"]: r["body"] for r in spark.read.parquet(f"{out}/{t}_docs.parquet").collect()} for t in ("event", "removed"))
    assert clean | removed == bodies
    assert set(clean) == first and not set(clean) & set(removed)
    assert len(first) <= len(bodies) / 2 and not any(doc_id.startswith("z") for doc_id in first)
    # A clean collection stays as it is.
    assert {r["doc_id"] for r in jobs.deduplicate_collection(spark, out, again).collect()} == first


def test_item_win_rates(spark):
    body = ROUND | {"winningfaction": "CounterTerrorist", "ctequipment": "Knife-AWP-END", "tequipment": "Knife-AWP-Glock-END"}
    got = mining.equipment_win_rate(typed(spark, [body, body | {"winningfaction": "Spectate"}, body | {"winningfaction": None}]))
    assert {tuple(r) for r in got.collect()} == {("AWP", 2, 1, 50.0), ("Glock", 1, 0, 0.0)}


def test_wins_of_an_item_are_its_winning_baskets(spark):
    path = folder("sf0.01")
    baskets = Counter(i for r in jobs.winning_baskets(spark, path).collect() for i in r["items"])
    rates = jobs.equipment_win_rate(spark, path).collect()
    assert {r["item"]: r["wins"] for r in rates if r["wins"]} == baskets
    assert all(r["win_pct"] == 100.0 * r["wins"] / r["players"] for r in rates)


def test_rounds_without_a_winning_side_have_no_outcome(spark):
    values = {"ctequipvalue": 9000, "tequipvalue": 1000}
    winners = [{"winningfaction": w} for w in ("CounterTerrorist", "Terrorist", "Spectate", None, 7)] + [{}]
    docs = typed(spark, [ROUND | values | w for w in winners])
    outcomes = {r["doc_id"]: r["outcome"] for r in analyses.round_economy_class(docs).collect()}
    assert [outcomes[f"{i:03}"] for i in range(6)] == ["winHighValue", "winLowValue", None, None, None, None]
    assert sorted(map(tuple, analyses.economy_outcomes(docs).collect())) == [("winHighValue", 1), ("winLowValue", 1)]


def test_refreshed_analyses_are_those_of_the_clean_collection(spark):
    path, out = folder("sf0.001"), new_output_path(spark, "refresh")
    numbers = {(r["analysis"], r["item"], r["measure"]): r["value"] for r in refresh.refresh_analyses(spark, path, out).collect()}
    want = {("first_round_conversion", "", c): v for c, v in jobs.first_round_conversion(spark, out).first().asDict().items()}
    for job, item in ((jobs.weapon_kills, "weapon"), (jobs.side_balance, "map"), (jobs.economy_outcomes, "outcome"), (jobs.walk_stats, "map")):
        want |= {(job.__name__, r[item], c): r[c] for r in job(spark, out).collect() for c in r.asDict() if c != item}
    assert numbers == want
    # The files' demos are in the collection, and nothing is there twice.
    demos = {r["demo"] for r in jobs.read_event_collection(spark, out).collect()}
    loaded = {p["path"].rsplit("/", 1)[1].rsplit("_", 1)[0] for p in spark.read.parquet(f"{path}/record_files.parquet").collect()}
    assert demos & loaded
    assert spark.read.parquet(f"{out}/event_docs.parquet").count() == jobs.deduplicate_collection(spark, out, new_output_path(spark, "again")).count()
    assert spark.read.parquet(f"{out}/heat_zones").groupBy("map", "zone").count().where("count > 1").isEmpty()


def test_refreshed_analyses_read_typed_columns(spark, monkeypatch, tmp_path):
    seen = []
    name, (analysis, item) = next(iter(refresh.ANALYSES.items()))
    monkeypatch.setattr(refresh, "ANALYSES", {name: (lambda docs: seen.append(docs._jdf.queryExecution().optimizedPlan().toString()) or analysis(docs), item)})
    monkeypatch.setattr(refresh, "_write_heat_zones", lambda *_: None)
    # Made up for the test: one kill, and a file without records.
    body = '{"demo":"a","event":"kill","map":"de_dust2","killerweapon":"AWP"}'
    spark.createDataFrame([("1", body)], "doc_id string, body string").write.parquet(f"{tmp_path}/event_docs.parquet")
    spark.createDataFrame([("b_killEvents.csv", "")], "path string, content string").write.parquet(f"{tmp_path}/record_files.parquet")
    assert [r["value"] for r in refresh.refresh_analyses(spark, str(tmp_path), f"{tmp_path}/out").collect()] == [1.0]
    assert len(seen) == 1 and "from_json" not in seen[0]


def test_a_refresh_parses_each_record_line_once(spark, monkeypatch, tmp_path):
    parsed = []
    for module in (records, record_files):
        monkeypatch.setattr(module, "checked_lines", lambda files, kind, check=record_files.checked_lines: parsed.append(kind) or check(files, kind))
    # Made up for the test: maps in two cases, without a name or null, a broken line, and a file of no known kind.
    kill = "d{0},kill,{1},1,X:1;Y:2;Z:3,AWP,true,0,2,X:{0};Y:5;Z:6\n"
    files = [("a_killEvents.csv", kill.format(1, "m") + kill.format(2, "M") + kill.format(3, "") + "no record\n"), ("notes.txt", "x")]
    spark.createDataFrame(files, "path string, content string").write.parquet(f"{tmp_path}/record_files.parquet")
    old = [("1", '{"demo":"d1","event":"kill","map":"gone"}'), ("2", '{"demo":"e","event":"kill","killedposition":"X:1;Y:1;Z:1"}'), ("3", "[]")]
    spark.createDataFrame(old, "doc_id string, body string").write.parquet(f"{tmp_path}/event_docs.parquet")
    got = {(r["item"], r["value"]) for r in refresh.refresh_analyses(spark, str(tmp_path), f"{tmp_path}/out").where("analysis = 'weapon_kills'").collect()}
    assert sorted(parsed) == sorted(record_files.KINDS)
    assert got == {("AWP", 3.0), (None, 1.0)}
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {tuple(r) for r in rejected} == {("a_killEvents.csv", 4, "no record", "field_count"), ("notes.txt", 0, "", "unknown_kind")}
    zones = spark.read.parquet(f"{tmp_path}/out/heat_zones").collect()
    assert {(r["map"], r["x"], r["y"], r["z"]) for r in zones} == {("m", 1.0, 5.0, 6.0), ("m", 2.0, 5.0, 6.0)}


def test_models_of_a_refresh_share_one_read_of_the_kills(spark, monkeypatch, tmp_path):
    plans = []
    fit = refresh.spatial.heat_zones
    monkeypatch.setattr(refresh.spatial, "heat_zones", lambda spark, docs, name: plans.append(docs._jdf.queryExecution().withCachedData().toString()) or fit(spark, docs, name))
    docs = typed(spark, [KILL | {"map": name, "killedposition": HERE} for name in ("a", "b", "B", "")])
    refresh._write_heat_zones(spark, docs, f"{tmp_path}/zones")
    assert len(plans) == 2 and all(p.startswith("InMemoryRelation") for p in plans)
    assert {r["map"] for r in spark.read.parquet(f"{tmp_path}/zones").collect()} == {"a", "b"}
