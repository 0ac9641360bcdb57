"""Prepare a training corpus: from the documents of a folder to token files.

Each stage takes ``(spark, docs, folder)`` and returns what goes on; its result is written as
Parquet and read again as the next stage's documents. All but the last return the columns of
``documents``, whatever their names. Null and empty texts go with the documents of poor quality if the
model rejects them, are near duplicates of nothing, and hold no benchmark item; of repeated rows one
stays. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import decontamination, jobs, mixing, near_duplicates, quality
from matchlens.session import materialize
from matchlens.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else as one column, so that no operator's result takes a column's name."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``packed`` was given."""
    return rows.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the line-quality model rejects; it learns from the folder's labels."""
    scored = quality.score_documents(packed(docs), jobs.quality_model(spark, folder))
    return unpacked(scored.filter(F.col("score") >= jobs.LEAST_QUALITY), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share at least 80 % of their five-word n-grams, directly or through others, keep the first.

    Rows are told apart by id and text together, as an id may be missing or stand for several texts.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates.group_near_duplicates(docs.select(row.alias("doc_id"), "text"), n=5, percent=80)
    components = groups.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("component_id"))
    ids = docs.groupBy(row.alias("row")).agg(F.min("doc_id").alias("doc_id"))
    members = materialize(ids.join(components, "row"), "near-duplicate-rows")
    in_order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = members.groupBy("component_id").agg(F.min(in_order)["row"].alias("row"))
    others = members.join(firsts, "row", "left_anti").select(F.col("row").alias("other_row"))
    return docs.join(others, row == F.col("other_row"), "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    searched = decontamination.with_leaks(packed(docs), read_table(spark, folder, "benchmark"))
    return unpacked(searched.filter(F.size("leaks") == 0), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that the sources reach their target weights; none is cut."""
    return mixing.mixed_documents(docs, mixing.draw_mix(docs, jobs.SOURCE_WEIGHTS, whole_documents=True))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return jobs.write_and_digest(spark, docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
