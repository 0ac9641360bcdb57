"""Remove long strings of bytes that an earlier document already has.

Every byte goes that is covered by a string of ``least`` bytes which also starts in a document with a
smaller doc_id. Documents are dealt into buckets of bounded size, and their texts are shuffled once. Finding
the strings takes three steps:

1. Of all short strings inside a window of ``least`` bytes, the one with the lowest hash is the
   window's anchor. Equal windows have equal anchors, and neighbouring windows mostly share theirs,
   so few anchors stand for all windows. Each bucket sends the hashes of its anchors and learns which
   of them other documents have too.
2. The windows of those anchors are gathered by anchor. In each group a suffix order and the
   Burrows-Wheeler relation between neighbouring suffixes give the common prefixes of adjacent
   suffixes by increasing length: strings of length L + 1 are those of length L, extended by one byte to
   the left. The expansion stops at ``least``; what still stands together then is equal. An anchor at the
   edge of a passage that very many documents share has other surroundings in each of them: those
   are cut into single windows, which are dealt out by their own hashes.
3. Each bucket learns which of its windows were found, and its documents are cut.

Whole copies of an earlier document are recognised by their digest and take no part in steps 1 and 2.

Defined results: null and empty texts have no bytes; matches never cross documents; rows that repeat
a doc_id don't count as earlier than each other; a document without doc_id is kept as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.batches import utf8_bytes
from matchlens.llm.shingles import BASE, INVERSE, mix, powers
from matchlens.session import materialize

ANCHOR_BYTES = 16
#: A bucket of texts, and a group of anchors, stand for about so many characters of the corpus.
GROUP_CHARS = 8_000_000
#: Work arrays are several times as large as their text, so so many bytes are looked at together.
PIECE_BYTES = 1 << 17
#: So many surroundings are compared at once. The windows of anchors with more of them are dealt out one by one.
MOST_CONTEXTS = 1 << 14
CODES = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def find_anchors(data: np.ndarray, begins: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: the hash of its bytes, the first window that it stands for, and how many there are."""
    n, width = len(data) - ANCHOR_BYTES + 1, least - ANCHOR_BYTES + 1
    if len(data) < least:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers(BASE, len(data)))))
    codes = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * powers(INVERSE, len(data))[:n])
    # Lowest hash first, then the earlier place: both in one number.
    lowest = (codes >> np.uint64(28) << np.uint64(28)) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < width:
        lowest = np.minimum(lowest[: span - width], lowest[width - span :])
    # No window starts within ``least - 1`` bytes of its document's end.
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.maximum(begins[:-1], begins[1:] - least + 1), 1)
    np.add.at(change, begins[1:], -1)
    windows = np.flatnonzero(np.cumsum(change[: len(lowest)]) == 0)
    # Anchors never go back from one window to the next, so equal ones are neighbours.
    chosen = (lowest[windows] & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])[: len(chosen)])
    return codes[chosen[first]], windows[first], np.diff(np.append(first, len(chosen)))


def sorted_places(key: np.ndarray, bits: int) -> np.ndarray:
    """Places in the order of their keys of so many bits. Key and place in one number sort faster, if they fit."""
    own = len(key).bit_length()
    if bits + own > 63:
        return np.argsort(key)
    return np.sort(key << own | np.arange(len(key))) & ((1 << own) - 1)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` symbols (of 9 bits) or more.

    The first order is by 5 symbols packed in one number. Then the ranks of two stretches in a row make
    the next number.
    """
    n, span = len(symbols), 5
    padded = np.concatenate((symbols, np.zeros(span, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(span):
        key = key << 9 | padded[i : i + n]
    bits = 9 * span
    rank = np.empty(n, np.int64)
    while True:
        order = sorted_places(key, bits)
        if span >= depth:
            return order
        ordered = key[order]
        rank[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1])))
        bits = int(rank[order[-1]]).bit_length()
        key = rank << bits
        key[: max(0, n - span)] |= rank[span:]
        bits, span = 2 * bits, 2 * span


def equal_prefix_groups(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For suffixes in order: where a new group of equal prefixes of ``least`` symbols begins.

    A suffix and the one before it part at length L + 1 if their first symbols differ, or if the
    suffixes one symbol further on part at length L. So the places with common prefixes of 0, 1, 2, ...
    symbols come up in turn, and only those not found yet are looked at again.
    """
    n = len(order)
    place = np.empty(n + 1, np.int32)
    place[order] = np.arange(n)
    place[n] = n
    onward = place[order + 1]
    parts = np.append(np.concatenate(([True], symbols[order][1:] != symbols[order][:-1])), True)
    together = np.flatnonzero(~parts)
    this, before = onward[together], onward[together - 1]
    for _ in range(least - 1):
        group = np.cumsum(parts, dtype=np.int32)
        apart = group[this] != group[before]
        parts[together[apart]] = True
        # What has parted stays apart, so it need not be taken out every time.
        if 8 * np.count_nonzero(apart) > len(together):
            together, this, before = together[~apart], this[~apart], before[~apart]
    return parts[:-1]


def first_holders(contexts: list[bytes], first: np.ndarray, last: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Which document is the first to hold each window of ``least`` bytes of the contexts.

    ``first`` and ``last`` are the lowest and highest document that has a context. Returns (context,
    document, bits) with a bit for every window; windows that no other document has are left out.
    """
    lengths = np.array([len(c) for c in contexts])
    begins = np.concatenate(([0], np.cumsum(lengths + 1)))
    ends = begins[1:] - 1
    inked = np.ones(begins[-1], bool)
    inked[ends] = False
    symbols = np.full(begins[-1], 256)  # no byte, so no window inside a context equals one across an end
    symbols[inked] = np.frombuffer(b"".join(contexts), np.uint8)
    order = suffix_order(symbols, least)
    starts = np.flatnonzero(equal_prefix_groups(symbols, order, least))
    lowest = np.empty(len(symbols), np.int64)
    owner = np.repeat(np.arange(len(contexts)), lengths + 1)
    lowest[order] = np.repeat(np.minimum.reduceat(first[owner[order]], starts), np.diff(np.append(starts, len(order))))

    window = np.arange(int(lengths.max()) - least + 1)
    inside = window <= (lengths - least)[:, None]
    holder = np.where(inside, lowest[np.minimum(begins[:-1, None] + window, len(symbols) - 1)], last[:, None])
    new = np.ones(holder.shape, bool)
    new[:, 1:] = holder[:, 1:] != holder[:, :-1]
    context, start = np.nonzero(new)
    end = np.append(start[1:], 0)
    end[np.append(context[1:] != context[:-1], True)] = len(window)
    bits = ((np.int64(1) << (end - start)) - 1) << start
    earlier = holder[context, start]
    kept = earlier < last[context]
    return context[kept], earlier[kept], bits[kept]


def cut(data: np.ndarray, begins: np.ndarray, found: np.ndarray, whole: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """n_removed, n_spans and the digest of what is left, for texts in a row.

    ``found`` are the windows to remove; texts marked as ``whole`` go altogether.
    """
    change = np.bincount(found, minlength=len(data) + 1) - np.bincount(found + least, minlength=len(data) + 1)
    gone = (np.cumsum(change)[:-1] > 0) | np.repeat(whole, np.diff(begins))
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    edges = begins[:-1][begins[:-1] < len(data)]
    opens[edges] = gone[edges]
    removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[begins]) for x in (gone, opens))
    left = [data[a:b][~gone[a:b]] for a, b in zip(begins[:-1], begins[1:], strict=True)]
    return removed, spans, np.array([hashlib.sha256(x.tobytes()).hexdigest() for x in left])


def pieces(begins: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts in a row with about ``PIECE_BYTES`` each; one text is never cut."""
    first = 0
    while first < len(begins) - 1:
        until = max(first + 1, int(np.searchsorted(begins, begins[first] + PIECE_BYTES, side="right")) - 1)
        yield first, until
        first = until


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


class Bucket:
    """The texts of one bucket in a row, in an order that is the same each time.

    ``copies`` are the codes of rows whose text an earlier document has.
    """

    def __init__(self, rows: pa.Table, copies: pa.ChunkedArray):
        rows = rows.sort_by([("doc_id", "ascending"), ("code", "ascending")]).combine_chunks()
        self.doc_id = rows.column("doc_id").chunk(0)
        self.ids = self.doc_id.fill_null(0).to_numpy(zero_copy_only=False)
        self.data, self.begins = utf8_bytes(rows.column("text").chunk(0))
        self.whole = np.isin(rows.column("code").to_numpy(), copies.drop_null().to_numpy())
        self.compared = self.doc_id.is_valid().to_numpy(zero_copy_only=False) & ~self.whole

    def anchors(self, least: int, n_groups: int) -> tuple[np.ndarray, ...]:
        """For each anchor: its group and key in one number, the first window, how many there are, and the text it is in."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first, until in pieces(self.begins):
            begins = self.begins[first : until + 1]
            codes, windows, counts = find_anchors(self.data[begins[0] : begins[-1]], begins - begins[0], least)
            found.append((codes, windows + begins[0], counts))
        codes, windows, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        owner = np.searchsorted(self.begins, windows, side="right") - 1
        kept = self.compared[owner]
        return grouped(codes[kept], n_groups), windows[kept], counts[kept], owner[kept]


def grouped(codes: np.ndarray, n_groups: int) -> np.ndarray:
    """A number for each hash: the group that it belongs to in the upper half, a key in the lower."""
    return (codes % np.uint64(n_groups)) << np.uint64(32) | codes >> np.uint64(32)


def by_group(codes: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The groups in a sorted list of such numbers, and where each one stands."""
    groups, first = np.unique(codes >> np.uint64(32), return_index=True)
    return groups.astype(np.int32), [slice(*x) for x in zip(first.tolist(), [*first[1:].tolist(), len(codes)], strict=True)]


def shared_anchors(keys: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """For each key of each bucket: 0 if only one document has it, 2 if it has more than ``most`` places, else 1.

    ``counts`` is twice the number of places in the bucket, and 1 more if they are in several documents.
    """
    _, key = np.unique(keys, return_inverse=True)
    places, several = np.bincount(key, counts >> 1), (np.bincount(key) > 1) | (np.bincount(key, counts & 1) > 0)
    return (several * np.where(places > most, 2, 1)).astype(np.uint8)[key]


def runs_of_keys(keys: np.ndarray, most: int) -> Iterator[slice]:
    """Cut sorted keys into runs of at most ``most``, but never between equal ones."""
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    first = 0
    while first < len(keys):
        until = int(ends[max(np.searchsorted(ends, first + most, side="right") - 1, np.searchsorted(ends, first, side="right"))])
        yield slice(first, until)
        first = until


def expand(wanted: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places (i, j) with wanted[i] == numbers[j]; ``numbers`` ascend."""
    first, last = np.searchsorted(numbers, wanted), np.searchsorted(numbers, wanted, side="right")
    times = last - first
    i = np.repeat(np.arange(len(wanted)), times)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(times) - times, times) + first[i]


def remove_repeats(documents: DataFrame, least: int = 50) -> DataFrame:
    """A row for each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    if not ANCHOR_BYTES < least <= ANCHOR_BYTES + 62:
        raise ValueError(f"least must be above {ANCHOR_BYTES} and at most {ANCHOR_BYTES + 62}")
    n_groups = max(1, (documents.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS)
    # The code tells apart different texts with the same doc_id.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("code", F.xxhash64("doc_id", "text"))
    texts = texts.withColumn("bucket", F.pmod("code", F.lit(n_groups)).cast("int"))

    digests = texts.filter((F.octet_length("text") >= least) & F.col("doc_id").isNotNull()).select(
        "bucket", "doc_id", "code", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = materialize(digests.join(firsts, "digest").filter("doc_id > first").select("bucket", F.col("code").alias("copy")), "copies")

    def send_anchors(key: tuple, rows: pa.Table, notes: pa.Table) -> pa.Table:
        codes, _, _, owner = Bucket(rows, notes.column("copy")).anchors(least, n_groups)
        distinct, first, place, times = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
        last = np.zeros(len(distinct), np.int64)
        last[place] = owner
        counts = (times << 1 | (last > owner[first])).astype(np.int32)
        groups, where = by_group(distinct)
        keys = distinct.astype(np.uint32)
        return pa.table({
            "part": groups, "bucket": np.full(len(groups), key[0].as_py(), np.int32),
            "keys": pa.array([keys[x].tobytes() for x in where], pa.binary()),
            "counts": pa.array([counts[x].tobytes() for x in where], pa.binary()),
        })

    def compare_anchors(table: pa.Table) -> pa.Table:
        shared = shared_anchors(joined(table.column("keys"), np.uint32), joined(table.column("counts"), np.int32), MOST_CONTEXTS)
        ends = np.cumsum([len(x) // 4 for x in table.column("keys").to_pylist()])[:-1]
        return pa.table({
            "bucket": table.column("bucket"), "part": table.column("part"),
            "shared": pa.array([x.tobytes() for x in np.split(shared, ends)], pa.binary()),
        })

    def send_contexts(key: tuple, rows: pa.Table, notes: pa.Table) -> pa.Table:
        bucket = Bucket(rows, notes.column("copy"))
        codes, start, counts, owner = bucket.anchors(least, n_groups)
        _, place = np.unique(codes, return_inverse=True)
        shared = joined(notes.filter(pc.is_valid(notes.column("part"))).sort_by("part").column("shared"), np.uint8)[place]
        near, crowded = np.flatnonzero(shared == 1), np.flatnonzero(shared == 2)
        single = np.repeat(crowded, counts[crowded])
        step = np.arange(len(single)) - np.repeat(np.cumsum(counts[crowded]) - counts[crowded], counts[crowded])
        start = np.concatenate((start[near], start[single] + step))
        end = start + least + np.concatenate((counts[near] - 1, np.zeros(len(single), np.int64)))
        owner = np.concatenate((owner[near], owner[single]))
        text = bucket.data.tobytes()
        around = pa.array([text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()).dictionary_encode()
        # However many documents of the bucket share a context, it is sent once.
        place, distinct = around.indices.to_numpy(), around.dictionary.to_pylist()
        first = np.unique(place, return_index=True)[1]
        last = np.zeros(len(distinct), np.int64)
        last[place] = owner
        codes = np.concatenate((codes[near], np.zeros(len(single), np.uint64)))[first]
        alone = np.flatnonzero(first >= len(near))
        own = b"".join(hashlib.blake2b(distinct[i], digest_size=8).digest() for i in alone.tolist())
        codes[alone] = grouped(np.frombuffer(own, np.uint64), n_groups)
        order = np.argsort(codes, kind="stable")
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order))
        groups, where = by_group(codes[order])
        columns = {
            "keys": codes[order].astype(np.uint32), "lengths": (end - start)[first[order]].astype(np.uint8),
            "first": bucket.ids[owner[first[order]]], "last": bucket.ids[last[order]],
        }
        own_part = -1 - key[0].as_py()
        # The last row goes on to the last step as it is.
        return pa.table({
            "part": np.append(groups, np.int32(own_part)), "bucket": np.full(len(groups) + 1, key[0].as_py(), np.int32),
            "base": np.array([*(x.start for x in where), 0], np.int32),
            "contexts": pa.array([*(b"".join(distinct[i] for i in order[x].tolist()) for x in where), b""], pa.binary()),
            **{name: pa.array([*(values[x].tobytes() for x in where), extra], pa.binary()) for (name, values), extra in zip(
                columns.items(), (start.astype(np.uint32).tobytes(), number[place].tobytes(), b"", b""), strict=True)},
        })

    def search(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:
            return pa.table({"bucket": table.column("bucket"), "starts": table.column("keys"), "numbers": table.column("lengths"),
                             "earlier": pa.nulls(len(table), pa.binary()), "bits": pa.nulls(len(table), pa.binary())})
        lengths, keys = joined(table.column("lengths"), np.uint8), joined(table.column("keys"), np.uint32)
        first, last = joined(table.column("first"), np.int64), joined(table.column("last"), np.int64)
        offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        data = pa.py_buffer(b"".join(table.column("contexts").to_pylist()))
        around = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), data]).dictionary_encode()
        place = around.indices.to_numpy()
        order = np.argsort(place, kind="stable")
        begins = np.searchsorted(place[order], np.arange(len(around.dictionary)))
        lowest, highest = np.minimum.reduceat(first[order], begins), np.maximum.reduceat(last[order], begins)
        keys = keys[order[begins]]
        by_key = np.argsort(keys, kind="stable")
        found = []
        # Short runs are faster, as their work arrays stay in the processor's cache.
        for run in runs_of_keys(keys[by_key], max(1, MOST_CONTEXTS // 16)):
            own = by_key[run]
            context, earlier, bits = first_holders(around.dictionary.take(pa.array(own)).to_pylist(), lowest[own], highest[own], least)
            found.append((own[context], earlier, bits))
        context, earlier, bits = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(context, kind="stable")
        sent, result = expand(place, context[order])
        result = order[result]
        useful = earlier[result] < last[sent]
        sent, result = sent[useful], result[useful]
        ends = np.cumsum([len(x) for x in table.column("lengths").to_pylist()])
        row = np.searchsorted(ends, sent, side="right")
        numbers = (sent - np.concatenate(([0], ends))[row] + table.column("base").to_numpy()[row]).astype(np.uint32)
        cuts = np.searchsorted(row, np.arange(1, len(ends)))
        return pa.table({"bucket": table.column("bucket"), "starts": pa.nulls(len(table), pa.binary())} | {
            name: pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary())
            for name, values in (("numbers", numbers), ("earlier", earlier[result]), ("bits", bits[result]))})

    def finish(rows: pa.Table, notes: pa.Table) -> pa.Table:
        bucket = Bucket(rows, notes.column("copy"))
        places = notes.filter(pc.is_valid(notes.column("starts")))
        start, number = joined(places.column("starts"), np.uint32).astype(np.int64), joined(places.column("numbers"), np.uint32)
        results = notes.filter(pc.is_valid(notes.column("bits")))
        numbers, earlier, bits = (joined(results.column(c), k) for c, k in (("numbers", np.uint32), ("earlier", np.int64), ("bits", np.int64)))
        order = np.argsort(numbers, kind="stable")
        at, result = expand(number, numbers[order])
        start, result = start[at], order[result]
        removed = earlier[result] < bucket.ids[np.searchsorted(bucket.begins, start, side="right") - 1]
        start, bits = start[removed], bits[result[removed]]
        found = np.sort(np.concatenate([start[bits >> i & 1 == 1] + i for i in range(least - ANCHOR_BYTES + 1)]))
        done = []
        for first, until in pieces(bucket.begins):
            begins = bucket.begins[first : until + 1]
            windows = found[slice(*np.searchsorted(found, begins[[0, -1]]))] - begins[0]
            done.append(cut(bucket.data[begins[0] : begins[-1]], begins - begins[0], windows, bucket.whole[first:until], least))
        n_removed, n_spans, left = (np.concatenate(x) for x in zip(*done, strict=True))
        return pa.table({"doc_id": bucket.doc_id, "n_bytes": np.diff(bucket.begins), "n_removed": n_removed, "n_spans": n_spans,
                         "kept_sha256": pa.array(left.tolist(), pa.string())})

    # All three steps read the texts by bucket, so Spark shuffles them once and uses that again.
    def with_texts(notes: DataFrame, work: Callable, schema: str) -> DataFrame:
        return texts.groupBy("bucket").cogroup(notes.unionByName(copies, allowMissingColumns=True).groupBy("bucket")).applyInArrow(work, schema)

    anchors = texts.groupBy("bucket").cogroup(copies.groupBy("bucket")).applyInArrow(
        send_anchors, "part int, bucket int, keys binary, counts binary")
    shared = anchors.groupBy("part").applyInArrow(compare_anchors, "bucket int, part int, shared binary")
    contexts = with_texts(shared, send_contexts, "part int, bucket int, base int, contexts binary, keys binary, lengths binary, first binary, last binary")
    found = contexts.groupBy("part").applyInArrow(search, "bucket int, starts binary, numbers binary, earlier binary, bits binary")
    return with_texts(found, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
