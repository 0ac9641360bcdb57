"""Encodings that must read back: positions and loadout strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlens.functions.loadouts import decode_loadouts, encode_loadouts
from matchlens.functions.positions import format_position, parse_position

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
items = st.lists(st.text(alphabet="ABCKnifeFlashGlockUSP0123456789", min_size=1, max_size=8).filter(
    lambda s: "END" not in s), max_size=6)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(finite, finite, finite), min_size=1, max_size=20))
def test_positions_read_back(spark, points):
    df = spark.createDataFrame([((x, y, z),) for x, y, z in points], "p struct<x:double,y:double,z:double>")
    back = df.select(parse_position(format_position(F.col("p"))).alias("q"), "p").collect()
    for r in back:
        assert tuple(r["q"]) == tuple(r["p"])


@settings(max_examples=20, deadline=None)
@given(st.lists(items, max_size=6))
def test_loadouts_read_back(spark, players):
    df = spark.createDataFrame([(players,)], "players array<array<string>>")
    encoded = df.select(encode_loadouts(F.col("players")).alias("e")).collect()[0]["e"]
    decoded = df.select(decode_loadouts(encode_loadouts(F.col("players"))).alias("d")).collect()[0]["d"]
    assert [list(p) for p in decoded] == [list(p) for p in players]
    again = spark.createDataFrame([(encoded,)], "e string").select(encode_loadouts(decode_loadouts(F.col("e"))).alias("x"))
    assert again.collect()[0]["x"] == encoded


def test_bad_position_text(spark):
    # Made-up malformed positions: missing parts, NaN, empty numbers, no labels.
    rows = ["X:10.5;Y:-20;Z:1E-05", "X:12.5;Y:-40", "X:NaN;Y:3;Z:1", "X:;Y:1;Z:2", "10;20;30", "X:1e400;Y:0;Z:0"]
    df = spark.createDataFrame([(r,) for r in rows], "t string").select(parse_position(F.col("t")).alias("p"))
    got = [tuple(r["p"]) for r in df.collect()]
    assert got == [(10.5, -20.0, 1e-05), (12.5, -40.0, None), (None, 3.0, 1.0), (None, 1.0, 2.0),
                   (None, None, None), (None, 0.0, 0.0)]
