"""Mix sources to target weights by Sainte-Laguë apportionment of equal-word blocks.

A mix is drawn in three steps, all of them DataFrame operations:

1. every source gets a target number of words: its share of the budget by weight,
   stopped at ``max_repeats`` times its size, with the excess reshared by weight;
2. the budget is cut into equal blocks of words, and whole blocks go to sources, then
   to the shards of a source, by highest quotients ``weight / (2k - 1)``;
3. each shard lays its documents out in a seeded order and takes as many blocks as its
   quota says, from the start and round again. At most one document of a shard is cut, or
   rounded to all or nothing if documents are to stay whole.

Only sizes are shuffled; texts stay where they are. A source is split into shards of a
bounded number of words, so a source that holds a third of all rows is many small groups.

Defined results: a null text has no words; a null source is a source of its own, last in
order; rows that repeat a doc_id are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def with_targets(sources: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The budget is ``budget_share`` times all sizes. Sources are capped in the order in which a
    rising water line ``level * weight`` reaches ``max_repeats * source_size``; what the capped
    ones leave is shared by the others, so one running sum finds the final level.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    cap = max_repeats * F.col("source_size")
    return (
        sources.withColumn("_fills_at", cap / F.col("weight"))
        .withColumn("_capped_before", F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("_weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("_budget", F.lit(float(budget_share)) * F.sum("source_size").over(everything))
        .withColumn(
            "_level",
            (F.col("_budget") - F.col("_capped_before"))
            / (F.sum("weight").over(everything) - F.col("_weight_before")),
        )
        .withColumn("_line", F.max(F.when(F.col("_level") < F.col("_fills_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("_line") * F.col("weight"), cap.cast("double"))))
        .drop("_fills_at", "_capped_before", "_weight_before", "_budget", "_level", "_line")
    )


def apportion(rows: DataFrame, keys: list[str], group: list[str], seats: str, weight: str, cap: str) -> DataFrame:
    """Give ``seats`` whole blocks to the rows of each group by highest quotients; add ``quota``.

    Row ``i`` claims its k-th block with quotient ``weight / (2k - 1)``, up to ``cap`` blocks, and
    the highest claims win. Rounding ``weight * seats / total`` is already within a few blocks of
    that result, so only claims near the rounded share are ranked, not one row for each block.
    Equal quotients are settled by the order of ``keys``.
    """
    whole = Window.partitionBy(*group)
    order = [F.col(k).asc_nulls_last() for k in keys]
    total = F.sum(weight).over(whole)
    share = F.when(total > 0, F.col(weight) / total).otherwise(F.lit(0.0))
    near = (
        rows.withColumn("_share", share)
        .withColumn("_base", F.least(F.col(cap), F.floor(F.col("_share") * F.col(seats) + 0.5)))
        .withColumn("_off", F.abs(F.col(seats) - F.sum("_base").over(whole)) + F.count(F.lit(1)).over(whole))
        .withColumn("_margin", F.ceil(F.col("_share") * F.col("_off")) + 2)
        .withColumn("_sure", F.greatest(F.lit(0), F.col("_base") - F.col("_margin")))
        .withColumn("_most", F.least(F.col(cap), F.col("_base") + F.col("_margin")))
        .withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    )
    claims = near.withColumn(
        "_k",
        F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))),
    ).withColumn("_quotient", F.when(F.col("_k").isNotNull(), F.col(weight) / (2 * F.col("_k") - 1)))
    ranked = claims.withColumn(
        "_rank",
        F.row_number().over(whole.orderBy(F.col("_quotient").desc_nulls_last(), *order, "_k")),
    )
    won = (F.col("_quotient") > 0) & (F.col("_rank") <= F.col("_left"))
    kept = [c for c in rows.columns if c not in keys]
    return ranked.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in kept],
        (F.first("_sure") + F.sum(won.cast("long"))).cast("long").alias("quota"),
    )


def draw_mix(
    documents: DataFrame,
    weights: list[int],
    budget_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    shard_words: int = 1 << 18,
    seed: int = 17,
    whole_documents: bool = False,
) -> DataFrame:
    """What the mix takes of each document.

    ``weights`` go to the sources in code-point order, null last, and repeat. Returns doc_id,
    source, size, source_size, target (of the source), taken (words, repeats counted), and
    ``whole`` and ``part``: so many whole copies plus the first ``part`` words of one more. With
    ``whole_documents`` that is all of its words or none, whichever is nearer.
    """
    sizes = materialize(
        documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes"
    )
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    sources = with_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight),
        budget_share,
        max_repeats,
    ).withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))

    def same(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
        renamed = right.withColumnsRenamed({c: f"_{c}" for c in columns})
        match = [left[c].eqNullSafe(renamed[f"_{c}"]) for c in columns]
        return left.join(renamed, match).drop(*[f"_{c}" for c in columns])

    laid_out = same(sizes, sources, "source").withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))
    )
    shards = (
        laid_out.groupBy("source", "shard")
        .agg(F.sum("size").alias("shard_size"), F.first("target").alias("target"))
        .withColumn("blocks", F.when(F.col("shard_size") > 0, F.greatest(F.lit(1), F.round(F.col("shard_size") / block_words))).otherwise(0).cast("long"))
        .withColumn("most", max_repeats * F.col("blocks"))
    )
    by_source = (
        shards.groupBy("source")
        .agg(F.first("target").alias("target"), F.sum("most").alias("most"))
        .withColumn("seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    )
    source_quota = apportion(by_source, ["source"], [], "seats", "target", "most").select(
        "source", F.col("quota").alias("seats")
    )
    quotas = apportion(
        same(shards, source_quota, "source"), ["source", "shard"], ["source"], "seats", "shard_size", "most"
    ).select("source", "shard", "shard_size", "blocks", "quota")

    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    begins = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = same(laid_out.withColumn("begins", begins), quotas, "source", "shard")
    blocks = F.greatest(F.lit(1), F.col("blocks"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("until") - F.col("begins")))
    if whole_documents:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    return (
        placed.withColumn("whole", F.floor(F.col("quota") / blocks))
        .withColumn("until", F.floor((F.col("quota") % blocks) * F.col("shard_size") / blocks))
        .withColumn("part", part)
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("whole") * F.col("size") + F.col("part")).cast("long").alias("taken"),
            F.col("whole").cast("int").alias("whole"), F.col("part").cast("long").alias("part"),
        )
    )


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix with their own columns: a row for each whole copy and one for a cut copy.

    Cut copies keep the first ``part`` words and the white space before them. Rows that repeat a
    doc_id must agree in source and size to be told apart only by their texts.
    """
    counted = documents.withColumn("_size", count_words(F.col("text")))
    plan = mix.groupBy("doc_id", "source", "size").agg(
        F.max("whole").alias("_whole"), F.max("part").alias("_part")
    ).withColumnsRenamed({"doc_id": "_doc_id", "source": "_source", "size": "_of"})
    match = counted["doc_id"].eqNullSafe(plan["_doc_id"]) & counted["source"].eqNullSafe(plan["_source"])
    joined = counted.join(plan, match & (F.col("_size") == F.col("_of")))
    cut = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col("_part").cast("int")), ""
    )
    texts = F.when(F.col("_part") == F.col("_size"), F.array_repeat("text", F.col("_whole") + 1)).when(
        F.col("_part") > 0, F.concat(F.array_repeat("text", F.col("_whole")), F.array(cut))
    ).otherwise(F.array_repeat("text", F.col("_whole")))
    rows = joined.withColumn("text", F.explode(texts))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return rows.select(*documents.columns)
