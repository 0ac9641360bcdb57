"""Small pieces for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all (UTF-8 or binary) texts in a row, and where each begins (one entry more than texts).

    Null texts are empty. The bytes are a view of the batch, not a copy.
    """
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = pc.fill_null(texts, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or begins[-1] == begins[0]:
        return np.zeros(0, np.uint8), np.zeros(len(begins), np.int64)
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts in ``column`` stay near ``most_bytes``; one text is never cut.

    Work arrays are several times as large as the text they come from, so this bounds a task's memory.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, begins = utf8_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            until = int(np.searchsorted(begins, begins[first] + most_bytes, side="right")) - 1
            until = min(batch.num_rows, max(until, first + 1))
            yield batch.slice(first, until - first)
            first = until
