"""Record-file loading and quarantine against a plain Python reading of the same rules."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from matchlens.plans import records
from matchlens.sources.record_files import KINDS, checked_lines
from tests.conftest import folder

NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
RANGE = {"int": 2**31, "bigint": 2**63}


def convert(text, kind):
    """Typed value of one field, or the marker ``BAD``."""
    if kind == "string":
        return text
    if kind in RANGE:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return BAD
        v = int(text)
        return v if -RANGE[kind] <= v < RANGE[kind] else BAD
    if kind == "double":
        if not NUM.fullmatch(text):
            return BAD
        v = float(text)
        return v if math.isfinite(v) else BAD
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower(), BAD)
    parts = text.split(";")
    if len(parts) != 3:
        return BAD
    out = []
    for p in parts:
        if ":" not in p or ":" in p.split(":", 1)[0] and False:
            return BAD
        label, value = p.split(":", 1)
        if "," in label or not NUM.fullmatch(value):
            return BAD
        v = float(value)
        if not math.isfinite(v):
            return BAD
        out.append(v)
    return tuple(out)


BAD = object()


def model(path):
    """(valid rows per kind, rejected rows) following the loading rules line by line."""
    table = pq.read_table(f"{path}/record_files.parquet").to_pylist()
    chosen = {}
    for row in sorted(table, key=lambda r: r["path"]):
        chosen.setdefault(row["path"].rsplit("/", 1)[-1], row)
    valid = {k: [] for k in KINDS}
    rejected = []
    for row in chosen.values():
        kind = next((k for k, (suffix, _, _) in KINDS.items() if row["path"].endswith(suffix)), None)
        if kind is None:
            if row["content"]:
                rejected.append((row["path"], 0, "", "unknown_kind"))
            continue
        _, tag, fields = KINDS[kind]
        pieces = row["content"].split("\n")
        for i, raw in enumerate(pieces):
            line = raw[:-1] if raw.endswith("\r") else raw
            if i == 0 and line.startswith("﻿"):
                line = line[1:]
            if line == "":
                continue
            reason = None
            fs = line.split(",")
            if i == len(pieces) - 1:
                reason = "truncated"
            elif len(fs) != len(fields):
                reason = "field_count"
            elif fs[1] != tag:
                reason = "tag"
            else:
                values = [convert(f, t) for f, (_, t) in zip(fs, fields)]
                if any(v is BAD for v in values):
                    reason = "type"
                else:
                    valid[kind].append(tuple(values))
            if reason:
                rejected.append((row["path"], i + 1, line, reason))
    return valid, rejected


def norm(row):
    out = []
    for v in row:
        if hasattr(v, "asDict"):
            v = tuple(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_loading_matches_model(spark, data):
    path = folder(data)
    valid, rejected = model(path)
    for kind, job in [("kill", records.load_kill_files), ("round", records.load_round_files), ("match", records.load_match_files)]:
        got = sorted(map(norm, job(spark, path).collect()), key=repr)
        assert got == sorted(valid[kind], key=repr), kind
    got = sorted(tuple(r) for r in records.quarantined_record_lines(spark, path).collect())
    assert got == sorted(rejected)


def test_reasons_on_made_up_files(spark):
    # Made-up record files: a good line, a wrong tag, a decimal comma, a clan name with a comma,
    # a copy under another folder, an unknown kind, and a file cut off mid-line.
    good = "d.dem,matchEnd,de_x,2710.5,Demo Client,13490,4,450000,2711,TeamA,TeamB"
    files = [
        ("in/a/d.dem_matchResults.csv", "﻿" + good + "\r\n" + good.replace("matchEnd", "kill") + "\r\n"
         + good.replace("2710.5", "2710,5") + "\r\n" + good.replace("TeamB", "Team,B") + "\r\n\r\n"),
        ("re/d.dem_matchResults.csv", good + "\n"),
        ("in/a/d.dem_notes.txt", "hello\n"),
        ("in/a/e.dem_matchResults.csv", good + "\n" + good[:20]),
    ]
    df = spark.createDataFrame(files, "path string, content string")
    from matchlens.sources.record_files import load_records, rejected_lines
    assert load_records(df, "match").count() == 2
    got = sorted((r["path"], r["line_no"], r["reason"]) for r in rejected_lines(df).collect())
    assert got == [
        ("in/a/d.dem_matchResults.csv", 2, "tag"), ("in/a/d.dem_matchResults.csv", 3, "field_count"),
        ("in/a/d.dem_matchResults.csv", 4, "field_count"), ("in/a/d.dem_notes.txt", 0, "unknown_kind"),
        ("in/a/e.dem_matchResults.csv", 2, "truncated"),
    ]


def test_folder_of_files_loads_like_the_table(spark, tmp_path):
    from matchlens.sources.record_files import files_in_folder, load_records, rejected_lines
    path = folder("sf0.01")
    table = pq.read_table(f"{path}/record_files.parquet").to_pylist()
    for row in table:
        target = tmp_path / row["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(row["content"].encode("utf-8"))
    files = files_in_folder(spark, str(tmp_path))
    assert sorted(r["path"] for r in files.collect()) == sorted(r["path"] for r in table)
    from_table = spark.read.parquet(f"{path}/record_files.parquet")
    for kind in KINDS:
        assert sorted(map(norm, load_records(files, kind).collect()), key=repr) == sorted(
            map(norm, load_records(from_table, kind).collect()), key=repr)
    assert sorted(map(tuple, rejected_lines(files).collect())) == sorted(map(tuple, rejected_lines(from_table).collect()))


def test_a_record_line_is_parsed_once(spark):
    files = spark.createDataFrame([("a_killEvents.csv", "")], "path string, content string")
    valid = checked_lines(files, "kill").where("reason is null")
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
