"""Find benchmark items inside training documents: BM25 retrieval with block-max bounds, then a word check.

The items of a benchmark form an inverted index with BM25 weights, each item's weights divided
by its score against itself, so that a score says which share of the item a passage has. Every
document is read as overlapping passages, and every passage is a query:

1. for each block of items, the sum of the highest weight that the block has for each of the
   passage's terms bounds the score of all its items, and most blocks end there;
2. items of the blocks that are left are scored in full, and all at or above ``least_score`` are kept;
3. a kept item counts as a leak if the words around the passage hold most of it, with both its question
   and its answer (its last line, or last sentence), but for a few edited words.

Passages are handled together as arrays, not one by one. The index is sent to all tasks. Its size
is bounded: a large benchmark is cut into segments of ``SEGMENT_CHARS`` characters, and the
documents pass through one after the other.

Defined results: case and punctuation at the ends of words don't count; null and empty texts have no
leaks; null and empty items are never found; repeated rows and items are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.batches import small_batches

SEGMENT_CHARS = 4_000_000
BLOCK_ITEMS = 16
#: BM25: how soon repeats of a term stop counting, and how much an item's length counts.
K1, B = 1.2, 0.75
#: Words so far apart still count as neighbours, so that up to two edited words in a row part nobody.
REACH = 3
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, lower-cased and without punctuation at their ends, and where each text's words begin."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    return pc.ascii_trim(words.flatten(), characters=EDGES), np.concatenate(([0], np.cumsum(counts)))


def question_and_answer(text: str) -> tuple[str, str]:
    """The answer is the last line, or the last sentence of a single line; it may be missing."""
    head, _, tail = text.strip().rpartition("\n")
    if not head:
        ends = [m.end() for m in re.finditer(r"[.?!]\s+", text.strip())]
        cut = ends[-1] if ends else 0
        head, tail = text.strip()[:cut], text.strip()[cut:]
    return (head, tail) if head else (tail, "")


def found_words(question: list[str], answer: list[str], around: list[str]) -> tuple[int, int]:
    """How many words of the question and of the answer stand close to a neighbour of theirs in ``around``.

    Neighbours are up to ``REACH`` words apart, so an edited word doesn't take those beside it along.
    """
    item = question + answer
    pairs = {pair for apart in range(1, REACH + 1) for pair in zip(around, around[apart:], strict=False)}
    found = [False] * len(item)
    for apart in range(1, REACH + 1):
        for i, pair in enumerate(zip(item, item[apart:], strict=False)):
            if pair in pairs:
                found[i] = found[i + apart] = True
    # A single word has no neighbour of its own part, and its part may stand somewhere else.
    for part, at in ((question, 0), (answer, len(question))):
        if len(part) == 1:
            found[at] = part[0] in around
    return sum(found[: len(question)]), sum(found[len(question) :])


def holds_most(found: int, n_words: int) -> bool:
    """At least half of a part's words, or all but two: one or two edits can change all of a short answer."""
    return 2 * found >= n_words or found >= n_words - 2


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``count[i]`` of them, for every i in a row."""
    return np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())


@dataclass(frozen=True)
class ItemIndex:
    """The inverted index of some items: postings by term, and the highest weights by block of items."""

    item_ids: list[int]
    parts: list[tuple[list[str], list[str]]]
    vocabulary: pa.Array
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    #: Half a passage, in words: two halves hold the longest item.
    half: int

    @staticmethod
    def build(rows: list[tuple[int, str]]) -> ItemIndex:
        words, begins = split_words(pa.array([text for _, text in rows], pa.string()))
        coded = words.dictionary_encode()
        terms, lengths = coded.indices.to_numpy().astype(np.int64), np.diff(begins)
        key, times = np.unique(terms * len(rows) + np.repeat(np.arange(len(rows)), lengths), return_counts=True)
        term, item = key // len(rows), key % len(rows)
        n_terms = len(coded.dictionary)
        frequency = np.bincount(term, minlength=n_terms)
        rarity = np.log(1 + (len(rows) - frequency + 0.5) / (frequency + 0.5))
        weights = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weights /= np.bincount(item, weights, minlength=len(rows))[item]
        n_blocks = -(-len(rows) // BLOCK_ITEMS)
        block_key, place = np.unique(term * n_blocks + item // BLOCK_ITEMS, return_inverse=True)
        highest = np.zeros(len(block_key))
        np.maximum.at(highest, place, weights)

        def begin(of: np.ndarray) -> np.ndarray:
            return np.searchsorted(of, np.arange(n_terms + 1))

        parts = []
        for _, text in rows:
            parts.append(tuple(list(filter(None, split_words(pa.array([p]))[0].to_pylist())) for p in question_and_answer(text)))
        return ItemIndex(
            [i for i, _ in rows], parts, coded.dictionary, begin(term), item, weights,
            begin(block_key // n_blocks), block_key % n_blocks, highest, max(16, -(-int(lengths.max()) // 2)),
        )

    def retrieve(self, terms: np.ndarray, begins: np.ndarray, least_score: float) -> tuple[np.ndarray, ...]:
        """All (first word of the passage, document, item, score) with at least that score.

        ``terms`` are the term of each word, or -1; ``begins`` where each document's words begin.
        """
        n_terms, n_blocks = len(self.vocabulary), -(-len(self.item_ids) // BLOCK_ITEMS)
        n_halves = np.maximum(1, -(-np.diff(begins) // self.half))
        first_half = np.concatenate(([0], np.cumsum(n_halves)))
        document = np.repeat(np.arange(len(n_halves)), n_halves)
        known = np.flatnonzero(terms >= 0)
        owner = np.searchsorted(begins, known, side="right") - 1
        half = first_half[owner] + (known - begins[owner]) // self.half
        key = np.unique(half * n_terms + terms[known])
        half, term = key // n_terms, key % n_terms

        n = self.block_first[term + 1] - self.block_first[term]
        at = _ranges(self.block_first[term], n)
        bound = np.bincount(
            np.repeat(half, n) * n_blocks + self.blocks[at], self.block_weights[at], minlength=first_half[-1] * n_blocks
        ).reshape(-1, n_blocks)
        bound[:-1] += bound[1:] * (document[1:] == document[:-1])[:, None]
        open_ = bound >= least_score
        passage = np.flatnonzero(open_.any(axis=1))

        half_first = np.searchsorted(half, np.arange(first_half[-1] + 1))
        last = np.where(np.append(document[1:] == document[:-1], False)[passage], passage + 2, passage + 1)
        n = half_first[last] - half_first[passage]
        query = np.unique(np.repeat(np.arange(len(passage)), n) * n_terms + term[_ranges(half_first[passage], n)])
        place, term = query // n_terms, query % n_terms
        n = self.first[term + 1] - self.first[term]
        at, place = _ranges(self.first[term], n), np.repeat(place, n)
        able = open_[passage[place], self.items[at] // BLOCK_ITEMS]
        pair, where = np.unique(place[able] * len(self.item_ids) + self.items[at[able]], return_inverse=True)
        score = np.bincount(where, self.weights[at[able]], minlength=len(pair))
        kept = score >= least_score
        passage, item = passage[pair[kept] // len(self.item_ids)], pair[kept] % len(self.item_ids)
        owner = document[passage]
        return begins[owner] + (passage - first_half[owner]) * self.half, owner, item, score[kept]


def _leaks(index: ItemIndex, texts: pa.Array, least_score: float, least_overlap: float) -> list[list[dict]]:
    words, begins = split_words(texts)
    terms = pc.fill_null(pc.index_in(words, value_set=index.vocabulary), -1).to_numpy(zero_copy_only=False)
    best: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    for start, document, item, score in zip(*index.retrieve(terms.astype(np.int64), begins, least_score), strict=True):
        a, b = max(begins[document], start - index.half), min(begins[document + 1], start + 3 * index.half)
        around = list(filter(None, words.slice(a, b - a).to_pylist()))
        lengths = [len(part) for part in index.parts[item]]
        found = found_words(*index.parts[item], around)
        whole = sum(found) >= least_overlap * sum(lengths) and all(map(holds_most, found, lengths))
        if whole and score > best[document].get(item, {"score": -1})["score"]:
            question, answer = (n / of if of else 1.0 for n, of in zip(found, lengths, strict=True))
            best[document][item] = {
                "item_id": index.item_ids[item], "score": float(score), "question_overlap": question, "answer_overlap": answer,
            }
    return [[leaks[item] for item in sorted(leaks)] for leaks in best]


def item_segments(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of the items, one for every ``SEGMENT_CHARS`` characters of their texts."""
    length = F.length("text")
    before = F.sum(length).over(Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - length
    items = benchmark.filter(F.trim("text") != "").select(
        "item_id", "text", F.floor(before / SEGMENT_CHARS).alias("segment")
    )
    for (segment,) in items.select("segment").distinct().orderBy("segment").collect():
        rows = items.filter(F.col("segment") == segment).orderBy("item_id", "text").collect()
        yield ItemIndex.build([(row.item_id, row.text) for row in rows])


def with_leaks(
    documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5, least_overlap: float = 0.8
) -> DataFrame:
    """Add ``leaks`` to all columns: (item_id, score, question_overlap, answer_overlap) of every item found."""
    fields = [f for f in documents.columns if f not in ("text", "leaks")]
    rows = documents.select(F.struct(*fields).alias("other"), "text", F.array().cast(LEAKS).alias("leaks"))
    kind = pa.list_(
        pa.struct([("item_id", pa.int64()), *[(n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap")]])
    )
    for index in item_segments(benchmark):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 1):
                found = _leaks(index, batch.column(1), least_score, least_overlap)
                leaks = [old + new for old, new in zip(batch.column(2).to_pylist(), found, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(leaks, kind)], ["other", "text", "leaks"])

        rows = rows.mapInArrow(search, rows.schema)
    return rows.select("other.*", "text", "leaks")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document."""
    return with_leaks(documents.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.*"
    )
