"""Jobs over the text tables of a folder: each takes ``(spark, folder)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm import clustering, decontamination, embedding_duplicates, fingerprints, mixing, near_duplicates, personal_data, quality, repeats, token_counts, token_files
from matchlens.session import materialize, new_output_path
from matchlens.sources.tables import read_table

#: The end id that goes after every document in token files.
END_ID = 2
#: Weights of sources in code-point order, repeated.
SOURCE_WEIGHTS = [3, 1, 2]
#: Documents that score less are of poor quality.
LEAST_QUALITY = 0.3


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_and_digest(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Write documents as token files to ``out`` and return a digest of each one, read back from them."""
    out = out or new_output_path(spark, "token-files")
    token_files.write_token_files(documents, out, _tokenizer(tokenizer), END_ID)
    return token_files.token_digests(spark, out)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents."""
    return write_and_digest(spark, read_table(spark, folder, "documents"))


def section_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The token count of every line of every document, adding up to the documents' counts."""
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"), _tokenizer(tokenizer))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.span_digests(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognise an edited copy."""
    documents = read_table(spark, folder, "documents")
    return fingerprints.compare_with_edits(documents, fingerprints.build_lexicon(documents))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of one and a half times the corpus takes of each document."""
    return mixing.draw_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.LineModel:
    """The line model fitted on labelled documents outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return quality.train(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it passes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_documents(documents, quality_model(spark, folder), keep_text=False)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"), n=3, percent=90)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that an earlier one has."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), least=50)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after ten rounds of k-means with eight centroids, and how tight the clusters are."""
    vectors = clustering.cluster_vectors(read_table(spark, folder, "embeddings"), k=8, rounds=10, dimensions=64)
    clusters = materialize(vectors, "vector-clusters")
    # One row per cluster.
    sums = clusters.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"), F.first("centroid").alias("c"))
    sums = sums.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.array_join("c", ",").cast("binary"), 256)
    return clusters.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that lie within a cosine of 0.95 of each other, directly or through others."""
    return embedding_duplicates.group_similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)
