"""Write token ids as Simple-8b words, and read them back.

A token file set is a folder of Parquet files, written by Spark in ascending document order.
Parquet carries the index; the ids themselves are 64-bit words. Each row is one document:

- ``shard``, ``first``: the file's number, and how many ids of the file go before the document;
- ``doc_id``, ``n_tokens``;
- ``words``: little-endian 64-bit words. The top four bits choose how many ids of which width
  share the other 60 bits, lowest bits first (see ``PACKS``);
- ``blocks``: the first word of every block of ``BLOCK`` ids. Words never cross a block, so any
  range of ids can be decoded without what goes before it, and all words at once;
- ``escapes``: ids that need more than 60 bits; the k-th word with selector 0 stands for the k-th.

Defined results: null and empty texts have just the end id; rows that repeat a doc_id follow each
other in the order of their texts; a null doc_id goes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.batches import small_batches
from matchlens.llm.tokens import word_tokenizer

#: Selector: (ids in a word, bits of each). Selector 0 is an escape.
PACKS = {
    1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7),
    8: (7, 8), 9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60),
}
COUNTS = np.array([1, *[PACKS[s][0] for s in sorted(PACKS)], 1])
#: The first id that is too wide for each pack.
LIMITS = np.array([1 << PACKS[s][1] for s in sorted(PACKS)], np.uint64)
BLOCK = 256

FILE_SCHEMA = (
    "shard int, first long, doc_id long, n_tokens long, words binary, blocks array<int>, escapes array<long>"
)


def pack(ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack the blocks ``ids[begins[i]:begins[i + 1]]``, all of them at the same time.

    First every place learns which pack would start there: the one that holds most ids, fits them
    all and doesn't cross the block's end. Then each step writes the next word of every unfinished
    block. Returns the words and the first word of each block (one entry more than blocks).
    """
    n_ids, chosen = len(ids), np.zeros(len(ids), np.int8)
    room = np.minimum(np.repeat(begins[1:], np.diff(begins)) - np.arange(n_ids), 60).astype(np.uint8)
    # How many packs are too narrow for an id, and the most of any id from a place to ``reach`` places on.
    narrow = np.searchsorted(LIMITS, ids, side="right").astype(np.uint8)
    most, reach = narrow, 1
    for selector in sorted(PACKS, key=lambda s: PACKS[s][0]):
        n = PACKS[selector][0]
        if n > n_ids:
            break
        while reach < n:
            step = min(reach, n - reach)
            most, reach = np.maximum(most[:-step], most[step:]), reach + step
        np.copyto(chosen[: len(most)], selector, where=(most < selector) & (room[: len(most)] >= n))
    at, end = begins[:-1].copy(), begins[1:]
    open_ = np.flatnonzero(at < end)
    steps = []
    while len(open_):
        steps.append((open_, at[open_]))
        at[open_] += COUNTS[chosen[at[open_]]]
        open_ = open_[at[open_] < end[open_]]
    n_words = np.zeros(len(begins) - 1, np.int64)
    for blocks, _ in steps:
        n_words[blocks] += 1
    first = np.concatenate(([0], np.cumsum(n_words)))
    source = np.zeros(first[-1], np.int64)
    for step, (blocks, places) in enumerate(steps):
        source[first[blocks] + step] = places
    selectors = chosen[source]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (n, bits) in PACKS.items():
        own = np.flatnonzero(selectors == selector)
        for i in range(n if len(own) else 0):
            words[own] |= ids[source[own] + i].astype(np.uint64) << np.uint64(bits * i)
    return words, first


def unpack(words: np.ndarray, escapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, in order, and where each word's ids end."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for selector, (n, bits) in PACKS.items():
        own = np.flatnonzero(selectors == selector)
        for i in range(n if len(own) else 0):
            ids[ends[own] - n + i] = (words[own] >> np.uint64(bits * i)) & np.uint64((1 << bits) - 1)
    ids[ends[selectors == 0] - 1] = escapes.view(np.uint64)
    return ids, ends


def code_documents(ids: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], list[np.ndarray], list[np.ndarray]]:
    """Words, block offsets and escapes for each document; ``ends`` are the documents' ends in ``ids``."""
    starts = np.concatenate(([0], ends[:-1]))
    n_blocks = -(-(ends - starts) // BLOCK)
    first_block = np.concatenate(([0], np.cumsum(n_blocks)))
    inside = np.arange(first_block[-1]) - np.repeat(first_block[:-1], n_blocks)
    begins = np.append(np.repeat(starts, n_blocks) + inside * BLOCK, len(ids))
    words, first_word = pack(ids, begins)
    escaped = np.flatnonzero(ids >= 1 << 60) if ids.itemsize == 8 else np.zeros(0, np.int64)
    cuts = np.searchsorted(escaped, np.concatenate(([0], ends)))
    code, cut = words.astype("<u8").tobytes(), (8 * first_word[first_block]).tolist()
    return (
        [code[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)],
        [first_word[a:b] - first_word[a] for a, b in zip(first_block[:-1], first_block[1:], strict=True)],
        [ids[escaped[a:b]].view(np.int64) if b > a else escaped[:0] for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
    )


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, marks_as_text: bool = False) -> None:
    """Encode every document, append ``end_id``, and write the token files to the new folder ``path``.

    The string of a special token inside a text gives that token's id, as in the tokenizers library, or
    those of ordinary text with ``marks_as_text``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, before = word_tokenizer(tokenizer, marks_as_text), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, 1):
            ids, ends = words.encode_column(batch.column(1))
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            n_tokens = np.diff(ends, prepend=0)
            columns = code_documents(ids, ends)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), shard, np.int32)), pa.array(before + ends - n_tokens),
                    batch.column(0), pa.array(n_tokens), pa.array(columns[0], pa.binary()),
                    pa.array(columns[1], pa.list_(pa.int32())), pa.array(columns[2], pa.list_(pa.int64())),
                ],
                ["shard", "first", "doc_id", "n_tokens", "words", "blocks", "escapes"],
            )
            before += int(ends[-1])

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document: doc_id, start (ids of all documents before it), n_tokens, ids."""
    return _read(spark, path, "ids array<long>", lambda ids: ids.view(np.int64))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with the CRC-32 of the ids as 32-bit integers in place of the ids."""
    return _read(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    name, kind = column.split()
    arrow = pa.list_(pa.int64()) if kind.startswith("array") else pa.int64()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4):
            code = batch.column(4).to_pylist()
            escapes = batch.column(5).flatten().to_numpy(zero_copy_only=False)
            ids, _ = unpack(np.frombuffer(b"".join(code), "<u8"), escapes)
            ends = np.cumsum(batch.column(3).to_numpy())
            made = [make(ids[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(made, arrow)], ["shard", "first", "doc_id", "n_tokens", name])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("ids_in_shard")).select(
        "shard", F.coalesce(F.sum("ids_in_shard").over(before), F.lit(0)).alias("shard_start")
    )
    decoded = files.select("shard", "first", "doc_id", "n_tokens", "words", "escapes").mapInArrow(
        decode, f"shard int, first long, doc_id long, n_tokens long, {column}"
    )
    return decoded.join(shards, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", name
    )
