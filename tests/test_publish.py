"""Writers: CSV round trips, the tagged collection, full and incremental extraction, merging, documents."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlens.functions.positions import parse_position
from matchlens.plans import publish, records, replays, reports
from matchlens.plans.collection import weapon_kills
from matchlens.sources.files import committed_children
from matchlens.sources.record_files import KINDS
from tests.conftest import folder, rows_of

DATA = "sf0.01"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="matchlens-test-")


def _read_back(spark, files: str, kind: str):
    """Read written CSV files with the record schema; positions are parsed from their text."""
    fields = KINDS[kind][2]
    schema = ", ".join(f"{n} {'string' if t == 'position' else t}" for n, t in fields)
    df = spark.read.schema(schema).option("nullValue", "\u0001").csv(files)
    # An empty field reads back as null; the format does not tell '' from null.
    return df.select(*[parse_position(F.when(F.col(n) != "", F.col(n))).alias(n) if t == "position"
                       else F.coalesce(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n) for n, t in fields])


@pytest.mark.parametrize("data", [DATA, "odd"])
def test_kill_csv_round_trip(spark, data):
    path, out = folder(data), fresh()
    lines = publish.export_kills_csv(spark, path, out=out)
    kills = replays.extract_kills(spark, path)
    assert lines.count() == kills.count()
    names = sorted(n for n in os.listdir(f"{out}/files") if not n.startswith("."))
    demos = sorted(r["demo"] for r in kills.select("demo").distinct().collect())
    assert names == [f"{d}_killEvents.csv" for d in demos]
    back = _read_back(spark, f"{out}/files", "kill").drop("event")
    want = kills.drop("seq").withColumn("map", F.coalesce("map", F.lit("")))
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(want), key=repr)


@pytest.mark.parametrize("data", [DATA, "odd"])
def test_round_and_match_csv_round_trip(spark, data):
    path = folder(data)
    for job, kind, source in [(publish.export_rounds_csv, "round", replays.round_results),
                              (publish.export_matches_csv, "match", replays.match_results)]:
        out = fresh()
        job(spark, path, out=out)
        back = _read_back(spark, f"{out}/files", kind).drop("event")
        want = source(spark, path)
        want = want.drop("seq") if "seq" in want.columns else want
        strings = [n for n, t in KINDS[kind][2] if t == "string" and n in want.columns]
        want = want.withColumns({c: F.coalesce(c, F.lit("")) for c in strings})
        assert sorted(rows_of(back), key=repr) == sorted(rows_of(want), key=repr), kind


def test_quoted_fields(spark):
    from matchlens.sources.exports import record_lines
    rows = spark.createDataFrame(
        [("d", "de,x", 1.5, None, 4, 4, 1, 2.5, 'Team "A"', "B")],
        "demo string, map string, end_time double, client_name string, network_protocol int, protocol int, "
        "signon_length int, playback_time double, first_round_winner string, last_round_winner string")
    line = record_lines(rows, "match").collect()[0]["line"]
    assert line == 'd,matchEnd,"de,x",1.5,,4,4,1,2.5,"Team ""A""",B'


def test_collection_counts_per_event(spark):
    path = folder(DATA)
    coll = publish.build_event_collection(spark, path, out=fresh())
    counts = {r["event"]: r["n"] for r in coll.groupBy("event").agg(F.count("*").alias("n")).collect()}
    assert counts == {"kill": replays.extract_kills(spark, path).count(),
                      "roundResults": replays.round_results(spark, path).count(),
                      "matchEnd": replays.match_results(spark, path).count()}


def test_incremental_extraction_equals_full(spark):
    path = folder(DATA)
    full_out = fresh()
    full = sorted(rows_of(publish.extract_replays(spark, path, out=full_out)))
    out = fresh()
    first = publish.extract_new_demos(spark, path, out=out, max_demos=2)
    assert first.count() == 2
    # A run that stopped before committing leaves records under runs/ but no done list.
    done = committed_children(spark, f"{out}/done")[0]
    stray = done.replace("/done/", "/runs/").rsplit("/", 1)[0] + "/stopped"
    spark.read.parquet(done.replace("/done/", "/runs/") + "/kills").write.parquet(stray + "/kills")
    while True:
        before = publish.extracted_summary(spark, out).count()
        after = publish.extract_new_demos(spark, path, out=out, max_demos=2).count()
        if after == before:
            break
    assert sorted(rows_of(publish.extracted_summary(spark, out))) == full
    runs = [p.replace("/done/", "/runs/") for p in committed_children(spark, f"{out}/done")]
    for table in ("kills", "rounds", "matches"):
        inc = spark.read.parquet(*[f"{r}/{table}" for r in runs])
        assert sorted(rows_of(inc), key=repr) == sorted(rows_of(spark.read.parquet(f"{full_out}/{table}")), key=repr)


def test_merge_is_idempotent(spark, tmp_path):
    path = folder(DATA)
    out1 = str(tmp_path / "m1")
    summary = records.merge_records_into_collection(spark, path, out=out1)
    loaded = {r["demo"] for r in records.load_match_files(spark, path).select("demo").collect()}
    merged = {(r["demo"], r["event"]): r["records"] for r in summary.collect()}
    kills = records.load_kill_files(spark, path)
    for demo in loaded:
        assert merged.get((demo, "kill"), 0) == kills.where(F.col("demo") == demo).count()
    # Use the merged collection as the collection of a second merge with the same files.
    second = str(tmp_path / "second")
    os.makedirs(second)
    spark.read.parquet(f"{out1}/event_docs").write.parquet(f"{second}/event_docs.parquet")
    spark.read.parquet(f"{path}/record_files.parquet").write.parquet(f"{second}/record_files.parquet")
    out2 = str(tmp_path / "m2")
    records.merge_records_into_collection(spark, second, out=out2)
    a = sorted(rows_of(spark.read.parquet(f"{out1}/event_docs")))
    b = sorted(rows_of(spark.read.parquet(f"{out2}/event_docs")))
    assert a == b


def test_weapon_documents_read_back(spark):
    path, out = folder(DATA), fresh()
    back = publish.save_weapon_documents(spark, path, out=out)
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(weapon_kills(spark, path)), key=repr)
    assert all(set(__import__("json").loads(line)) == {"Weapon", "NumberOfKills"}
               for name in os.listdir(out) if name.endswith(".json") for line in open(f"{out}/{name}"))


def test_report_text_written_in_order(spark):
    path, out = folder(DATA), fresh()
    lines = reports.weapon_kills_report(spark, path, out=out)
    want = [r["line"] for r in lines.orderBy("line_no").collect()]
    text = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            text += open(f"{out}/{name}", encoding="utf-8").read().splitlines()
    assert text == want
    ranked = weapon_kills(spark, path).collect()
    assert want == [f"{r['weapon']}: {r['kills']}" for r in ranked]


def test_json_lines_export_reads_like_the_table(spark):
    from matchlens.operators.analyses import side_balance
    from matchlens.sources.collection import read_event_collection, scan_events
    path, out = folder(DATA), fresh() + "/docs"
    spark.read.parquet(f"{path}/event_docs.parquet").select("body").write.text(out)
    from_json_lines = side_balance(scan_events(spark, out, "json"))
    assert rows_of(from_json_lines) == rows_of(side_balance(read_event_collection(spark, path)))
