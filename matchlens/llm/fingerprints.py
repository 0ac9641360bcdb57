"""I-Match fingerprints: hashes of a document's informative terms under randomised lexicons.

The lexicon keeps the terms whose share of documents lies within a band: neither so common that
every text has them, nor so rare that they tell single texts apart. Random parts of that lexicon
are then laid over a document, and the sorted distinct terms that it has of each part are hashed.
An edit changes only the hashes of those parts whose terms it touches, so the share of equal
hashes tells how alike two documents are.

One hash covers the whole lexicon, so texts that differ in any of its terms have different
fingerprints. The others are for likeness, and each should cover one or two of the document's terms.
So random lexicons exist at several levels, each with half the terms of the one before and cut
into ``PARTS`` parts, and a fingerprint has the two levels that suit the document's number of
terms. Documents are compared on the levels that they share.

Everything is DataFrame expressions. The band bounds the lexicon whatever the size of the corpus,
to (mean distinct terms of a document) / (least share) terms, which is what allows its broadcast.

Defined results: null and empty texts have no terms; a text without terms of the lexicon is known
by the hash of its characters; repeated rows are separate documents; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.session import materialize

PARTS = 16
#: A document's level leaves between one and two times so many of its terms.
TERMS_OF_LEVEL = 12
#: Documents are laid out in order by blocks of so many ids, as a power of 2.
BLOCK_BITS = 10


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses ``value`` several times and computes it once."""
    return F.transform(F.array(value), use)[0]


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-cased words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def build_lexicon(documents: DataFrame, least_share: float = 0.0005, most_share: float = 0.05) -> DataFrame:
    """The terms (as hashes) whose share of all documents is within the band.

    That share is the inverse document frequency without its logarithm.
    """
    n = documents.count()
    terms = documents.select(F.explode_outer(term_hashes(F.coalesce("text", F.lit("")))).alias("term"))
    within = F.col("term").isNotNull() & (F.col("count") >= least_share * n) & (F.col("count") <= max(1.0, most_share * n))
    return materialize(terms.groupBy("term").count().filter(within).select("term"), "lexicon")


def fingerprint(terms: Column, text_hash: Column) -> Column:
    """Write ``level.part.hash`` for the whole lexicon (level ``all``) and for each part that has terms.

    ``terms`` are those of the text that the lexicon has, sorted.
    """

    def part_hashes(terms: Column, level: Column) -> Column:
        def of_parts(own: Column) -> Column:
            parts = F.array_sort(F.array_distinct(F.transform(own, lambda t: F.shiftrightunsigned(t, 60))))
            return F.transform(
                parts,
                lambda part: F.concat_ws(
                    ".", level.cast("string"), part.cast("string"),
                    F.right(F.hex(F.xxhash64(F.filter(own, lambda t: F.shiftrightunsigned(t, 60) == part))), F.lit(8)),
                ),
            )

        return _with(F.filter(terms, lambda t: F.pmod(t, F.pow(F.lit(2), level).cast("long")) == 0), of_parts)

    def write(terms: Column) -> Column:
        level = F.greatest(F.lit(0), F.floor(F.log2(F.size(terms) / TERMS_OF_LEVEL))).cast("int")
        whole = F.array(F.concat(F.lit("all.0."), F.hex(F.xxhash64(terms))))
        hashes = _with(level, lambda depth: F.concat(whole, part_hashes(terms, depth), part_hashes(terms, depth + 1)))
        return F.when(F.size(terms) > 0, F.array_join(hashes, " "))

    return F.coalesce(_with(terms, write), F.concat(F.lit("none."), F.hex(text_hash)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the parts that either fingerprint has, on the levels of both."""

    def upto(listed: Column, dots: int) -> Column:
        return F.transform(listed, lambda e: F.substring_index(e, ".", dots))

    def compare(pair: Column) -> Column:
        parts = F.array_union(upto(pair["a"], 2), upto(pair["b"], 2))
        either = _with(
            F.array_intersect(upto(pair["a"], 1), upto(pair["b"], 1)),
            lambda levels: F.size(F.filter(parts, lambda e: F.array_contains(levels, F.substring_index(e, ".", 1)))),
        )
        return _with(either, lambda n: F.when(n == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(pair["a"], pair["b"])) / n))

    pair = F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    return F.when(a == b, F.lit(1.0)).otherwise(_with(pair, compare))


def add_fingerprints(rows: DataFrame, lexicon: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """(block, row, the columns to keep, a fingerprint for each text column), where ``texts`` maps new columns to texts.

    Terms meet the lexicon one by one and come together again by (block, row). If the rows lie by block,
    nothing moves for that. The other columns travel once, in a row of their own, not with every term.
    """
    hashes = [F.xxhash64(text).alias(name) for name, text in texts.items()]
    others = F.struct(*keep, F.struct(*hashes).alias("hashes"))
    no_others = F.lit(None).cast(rows.select(others).schema[0].dataType)

    def entries(number: int, text: str) -> Column:
        own = term_hashes(F.col(text))
        return F.transform(own, lambda t: F.struct(F.lit(number).alias("of"), t.alias("term"), no_others.alias("others")))

    first = F.array(F.struct(F.lit(-1).alias("of"), F.lit(None).cast("long").alias("term"), others.alias("others")))
    # The outer form keeps Spark from computing the array a second time to see whether it is empty.
    listed = rows.select("block", "row", F.inline_outer(F.concat(first, *(entries(i, text) for i, text in enumerate(texts.values())))))
    known = listed.join(F.broadcast(lexicon.withColumn("known", F.lit(True))), "term", "left").filter("known or of < 0")
    found = [F.sort_array(F.collect_list(F.when(F.col("of") == i, F.col("term")))).alias(name) for i, name in enumerate(texts)]
    together = known.groupBy("block", "row").agg(F.first("others", ignorenulls=True).alias("others"), *found)
    prints = [fingerprint(F.col(name), F.col(f"others.hashes.{name}")).alias(name) for name in texts]
    return together.select("block", "row", *(F.col(f"others.{name}") for name in keep), *prints)


def compare_with_edits(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    An edited text has its last third replaced by as many characters from the start of the next
    document by descending doc_id (after the last: the first; equal ids go by text). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.

    Texts move once, to blocks of neighbouring ids, where the next document is the next row. Only
    the last document of a block needs the first one of another block; a table with a row for each
    block leads it there.
    """
    text, block = F.coalesce("text", F.lit("")), F.coalesce(F.shiftright("doc_id", BLOCK_BITS), F.lit(-1 << 62))
    inside = Window.partitionBy("block").orderBy(F.desc_nulls_last("doc_id"), F.desc("text"))
    edited = F.expr("concat(left(text, length(text) - length(text) div 3), left(next_text, length(text) div 3))")
    digest = F.sha2(F.col("edited_text").cast("binary"), 256)

    in_order = (
        documents.select("doc_id", text.alias("text"), block.alias("block"))
        .withColumn("row", F.row_number().over(inside))
        .withColumn("next_text", F.lead("text").over(inside))
        .withColumn("is_last", F.col("next_text").isNull())
        .withColumn("edge_text", F.when((F.col("row") == 1) | F.col("is_last"), F.col("text")))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited_text", F.coalesce(edited, F.lit("")))
        .withColumn("edited_sha256", digest)
    )
    kept = ["doc_id", "n_chars", "edited_sha256", "is_last", "edge_text"]
    marked = add_fingerprints(in_order, lexicon, {"fingerprint": "text", "edited_fingerprint": "edited_text"}, kept)
    following = F.lead("fingerprint").over(Window.partitionBy("block").orderBy("row"))
    written = materialize(marked.withColumn("next_fingerprint", following), "documents-in-order")

    firsts = written.filter("row = 1").select("block", F.col("edge_text").alias("next_text"), F.col("fingerprint").alias("next_fingerprint"))
    before = F.coalesce(F.lag("block").over(Window.orderBy(F.desc("block"))), F.min("block").over(Window.partitionBy()))
    entered = firsts.join(firsts.select("block", before.alias("before")), "block").drop("block").withColumnRenamed("before", "block")
    lasts = (
        written.filter("is_last").select("block", "row", "doc_id", "n_chars", "fingerprint", F.col("edge_text").alias("text"))
        .join(entered, "block").withColumn("edited_text", edited).withColumn("edited_sha256", digest)
    )
    compared = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "next_fingerprint"]
    lasts = add_fingerprints(lasts, lexicon, {"edited_fingerprint": "edited_text"}, compared)
    return written.filter("not is_last").select(*compared, "edited_fingerprint").unionByName(lasts.drop("block", "row")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
