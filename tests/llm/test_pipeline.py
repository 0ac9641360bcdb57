"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from matchlens.session import materialize, new_output_path
from tests.conftest import folder


def copy_tables(spark, documents) -> str:
    """A folder with these documents and the labels and benchmark of the odd tables."""
    path = new_output_path(spark, "tables")
    documents.write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder('odd')}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


def test_odd_documents_with_clashing_columns(spark):
    own = spark.read.parquet(f"{folder('odd')}/documents.parquet").selectExpr("*", "'own' AS score", "doc_id AS leaks", "'own' AS document")
    path = copy_tables(spark, own)
    docs, sizes = own, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, path), name.replace(" ", "-"))
        assert docs.columns == own.columns
        assert docs.filter("score <> 'own' OR document <> 'own' OR NOT leaks <=> doc_id").count() == 0
        sizes.append(docs.count())
    assert own.count() > sizes[0] > sizes[1] >= sizes[2] > 0
    assert docs.exceptAll(own).count() == 0
    tokens = corpus_pipeline.run(spark, path).collect()
    assert tokens and {r["doc_id"] for r in tokens} <= {r["doc_id"] for r in docs.collect()}


def test_no_documents(spark):
    own = spark.read.parquet(f"{folder('odd')}/documents.parquet").limit(0)
    assert corpus_pipeline.run(spark, copy_tables(spark, own)).collect() == []
