"""Count the tokens of every section of a document from one encoding of the whole document.

Encoding a section by itself gives other tokens at its edges than the document has there, so the
counts would not add up. Here each document is encoded once; the byte lengths of its tokens give
their character spans, and a sorted interval join assigns each token to a section. A token that
crosses a boundary is allocated by a stated rule:

- ``first``: to the section of its first character;
- ``last``: to the section of its last character;
- ``longest``: to the section that holds most of its bytes, the earlier one of equals.

Sections are consecutive: each lasts until the next begins. By default every line is one,
together with its line end. Token counts of the sections always add up to the document's.

Defined results: a null or empty text has one empty section without tokens; repeated rows repeat
their sections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.batches import small_batches
from matchlens.llm.tokens import word_tokenizer

RULES = ("first", "last", "longest")


def line_starts(text: str) -> list[int]:
    """Where each line begins, in characters."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def assign_tokens(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """The number of tokens of each section; ``ends`` are the tokens' ends and ``starts`` the sections' starts."""
    begins = np.concatenate(([0], ends))[:-1]
    first = np.searchsorted(starts, begins, side="right") - 1
    if rule == "first":
        return np.bincount(first, minlength=len(starts))
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    if rule == "last":
        return np.bincount(last, minlength=len(starts))
    chosen = first.copy()
    for i in np.flatnonzero(first != last):
        cuts = np.concatenate(([begins[i]], starts[first[i] + 1 : last[i] + 1], [ends[i]]))
        chosen[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(chosen, minlength=len(starts))


def count_section_tokens(
    documents: DataFrame,
    tokenizer: str,
    rule: str = "longest",
    section_starts: Callable[[str], list[int]] = line_starts,
) -> DataFrame:
    """A row for each section of each document: doc_id, section (from 0), start, end, n_tokens.

    ``start`` and ``end`` are characters of the text. ``section_starts`` gives the ascending
    starts of a text's sections, the first of them 0.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in small_batches(batches, 1):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            places, spans, counts = [], [], []
            for text, code in zip(texts, words.encode(texts), strict=True):
                starts = np.array(section_starts(text), np.int64)
                spans.append(np.stack([starts, np.append(starts[1:], len(text))]))
                places.append(np.arange(len(starts)))
                if text.isascii():
                    at = starts
                else:
                    data = np.frombuffer(text.encode(), np.uint8)
                    at = np.flatnonzero(data & 0xC0 != 0x80)[starts]
                counts.append(assign_tokens(np.cumsum(words.sizes[np.frombuffer(code, "<u4")]), at, rule))
            rows = np.repeat(np.arange(len(texts)), [len(p) for p in places])
            start, end = np.concatenate(spans, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *map(pa.array, (np.concatenate(places), start, end, np.concatenate(counts)))],
                ["doc_id", "section", "start", "end", "n_tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long"
    )
