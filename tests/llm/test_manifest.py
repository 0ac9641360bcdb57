"""The Merkle manifest against trees built one node at a time. All rows are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchlens.llm.manifest import build_manifest, fold_proof, proof_digests, row_digest

SCHEMA = "doc_id long, source string, text string, root string, digest long, tree string, idx int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        start = i // 3 * 3
        found += [d for j, d in enumerate(level[start : start + 3], start) if j != i]
        i //= 3
    return found


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text), doc_id))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([row[2] for row in sorted(groups[s])]) for s in sources}
    over = tree([trees[s][-1][0] for s in sources])
    return [(doc_id, own, trees[s][-1][0], over[-1][0], "".join(siblings(trees[s], i) + siblings(over, g)))
            for g, s in enumerate(sources) for i, (_, _, own, doc_id) in enumerate(sorted(groups[s]))]


def odd_rows() -> list[tuple]:
    """Groups of one to 2,300 rows, a null group and an empty name, null and repeated ids, repeated rows, an empty and a long text."""
    rows = [(i * 7, "large", f"text {i % 50}\n") for i in range(2300)] + [(i, f"s{i % 4}", None) for i in range(35)]
    rows += [(5, "one", ""), (6, None, "ü" * 70_000), (3, None, "x"), (None, "", "a"), (None, "", "a"), (8, "", "b"), (8, "", "c"), (9, "é", "d")]
    return [(*row, "own root", 1, "own tree", 2) for row in rows]


@pytest.mark.parametrize("rows", [odd_rows(), odd_rows()[:1], odd_rows()[:3]], ids=["many groups", "one row", "one run"])
def test_manifest_matches_plain_trees(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = table.withColumn("leaf", row_digest([F.col("doc_id"), F.col("text")]))
    got = build_manifest(leaves, group="source", order="doc_id")
    assert set(got.columns) == {*table.columns, "leaf", "subroot", "proof"}
    found = got.select("doc_id", "leaf", "subroot", "root", proof_digests(F.col("proof"))).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))


def test_only_unchanged_rows_lead_to_the_root(spark):
    leaves = spark.createDataFrame(odd_rows(), SCHEMA).withColumn("leaf", row_digest([F.col("doc_id"), F.col("text")]))
    proved = build_manifest(leaves, group="source", order="doc_id")
    # Deliberately corrupted: line breaks are taken out.
    received = row_digest([F.col("doc_id"), F.translate("text", "\n", "")])
    for row in proved.select("text", "root", fold_proof(received, F.col("proof")).alias("folded")).collect():
        assert (row.folded == row.root) == ("\n" not in (row.text or ""))


def test_empty_table(spark):
    leaves = spark.createDataFrame([], SCHEMA).withColumn("leaf", row_digest([F.col("text")]))
    assert build_manifest(leaves, group="source", order="doc_id").collect() == []
