"""Document quality from line labels: a linear-chain conditional random field.

Every line of a document is labelled good or bad. The evidence is the make-up of the line and of
its neighbours (capitals, symbols, repeated words and lines, tables, length), and the chain lets a
line's label lean on the labels around it. Forward-backward gives each line's probability of being
good; their mean, weighted by length, is mapped to the document's score.

Labels exist for documents, not for lines. So training starts with the document's label on all
its lines, and then lets lines of bad documents that look good become good, but for the worst.

The model is fitted on the driver from the line features of at most ``most_rows`` labelled
documents; scoring runs in the tasks, over whole texts. Defined results: null and empty texts are
one empty line, scored like any other; repeated rows repeat their score; without usable labels of
both kinds every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.batches import small_batches, utf8_bytes

#: Characters whose share tells something about a line.
CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "symbol": b"#$%&*@^~<>{}[]\\=_/+",
    "shout": b"!?",
    "table": b"|\t",
    "stop": b".,;:",
}
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FEATURES = 12


def cut_lines(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every line; an empty document has one empty line."""
    breaks = np.flatnonzero(data == 10) + 1
    owner = np.searchsorted(begins, breaks - 1, side="right") - 1
    inner = breaks < begins[owner + 1]
    document = np.concatenate((np.arange(len(begins) - 1), owner[inner]))
    start = np.concatenate((begins[:-1], breaks[inner]))
    order = np.lexsort((start, document))
    start, document = start[order], document[order]
    last = np.append(document[1:] != document[:-1], True)
    end = np.where(last, begins[document + 1], np.append(start[1:], 0))
    return start, end, document


def line_features(data: np.ndarray, start: np.ndarray, end: np.ndarray, document: np.ndarray) -> np.ndarray:
    """``FEATURES`` numbers for each line, all near 0 to 1."""

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
        return (total[end] - total[start]).astype(np.float64)

    kinds = {name: count(np.isin(np.arange(256), list(own))[data]) for name, own in CLASSES.items()}
    blank = BLANK[data]
    begins = ~blank & np.concatenate(([True], blank[:-1]))[: len(data)]
    if len(data):
        begins[start[start < len(data)]] = ~blank[start[start < len(data)]]
    words = np.flatnonzero(begins)
    n_words = count(begins)
    # Sums of a random number for each byte tell words and lines apart well enough to find repeats.
    weights = np.random.default_rng(5).integers(1, 1 << 40, 256)
    weights[BLANK] = 0
    sums = np.concatenate(([0], np.cumsum(weights[data])))
    word_sums = np.diff(sums[np.append(words, len(data))])
    again = np.zeros(len(data), bool)
    again[words[1:]] = word_sums[1:] == word_sums[:-1]
    line_sums = sums[end] - sums[start]
    order = np.lexsort((start, line_sums, document))
    copy = np.zeros(len(start), bool)
    copy[order[1:]] = (line_sums[order[1:]] == line_sums[order[:-1]]) & (document[order[1:]] == document[order[:-1]])
    letters, per_word = kinds["capital"] + kinds["small"] + 1, np.maximum(n_words, 1)
    return np.stack(
        [
            kinds["capital"] / letters,
            kinds["digit"] / (letters + kinds["digit"]),
            np.minimum(1, kinds["symbol"] / per_word),
            np.minimum(1, kinds["shout"] / per_word),
            np.minimum(1, kinds["table"] / per_word),
            np.minimum(1, kinds["stop"] / per_word),
            count(again) / per_word,
            copy,
            np.log1p(n_words) / 5,
            np.minimum(2, (end - start) / per_word / 10),
            n_words < 4,
            n_words == 0,
        ],
        axis=1,
    )


def with_neighbours(features: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in its document, and a constant."""
    same = (document[1:] == document[:-1])[:, None]
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.concatenate((features, before, after, np.ones((len(features), 1))), axis=1)


def forward_backward(
    emission: np.ndarray, document: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of labels.

    ``emission`` is the log-odds of good from the evidence; ``transition[a, b]`` the log-weight of b
    after a. All documents advance together, one line at each step; those that ended drop out.
    """
    n = len(emission)
    begins = np.flatnonzero(np.append(True, document[1:] != document[:-1])) if n else np.zeros(0, np.int64)
    lengths = np.diff(np.append(begins, n))
    begins = begins[np.argsort(-lengths, kind="stable")]
    open_ = np.searchsorted(np.sort(-lengths), -np.arange(1, lengths.max(initial=0) + 1), side="right")
    good = 1 / (1 + np.exp(-np.clip(emission, -30, 30)))
    evidence, weight = np.stack([1 - good, good], axis=1), np.exp(transition)
    ahead, behind = np.ones((n, 2)), np.ones((n, 2))
    for step, many in enumerate(open_):
        at = begins[:many] + step
        into = evidence[at] * (ahead[at - 1] @ weight if step else 0.5)
        ahead[at] = into / into.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for step in range(len(open_) - 1, 0, -1):
        at = begins[: open_[step]] + step
        onward = evidence[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * weight * onward[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = onward @ weight.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass(frozen=True)
class LineModel:
    """Weights of the evidence, of label pairs, and the map from a document's mean to its score."""

    weights: np.ndarray
    transition: np.ndarray
    slope: float
    shift: float

    def document_means(self, features: np.ndarray, lengths: np.ndarray, document: np.ndarray) -> np.ndarray:
        good, _ = forward_backward(with_neighbours(features, document) @ self.weights, document, self.transition)
        weight = lengths + 1.0
        return np.bincount(document, good * weight) / np.bincount(document, weight)

    def scores(self, features: np.ndarray, lengths: np.ndarray, document: np.ndarray) -> np.ndarray:
        means = self.document_means(features, lengths, document)
        return 1 / (1 + np.exp(-(self.slope * means + self.shift)))


def _climb(gradient, x: np.ndarray, steps: int) -> np.ndarray:
    """Adam ascent with a step that falls to a tenth."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        rate = 0.3 * 0.1 ** (i / steps)
        x = x + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x


def fit(features: np.ndarray, lengths: np.ndarray, document: np.ndarray, labels: np.ndarray, rounds: int = 3, steps: int = 60) -> LineModel:
    """Fit the field and the final map; ``labels`` has 1 for a good document and 0 for a bad one."""
    if len(np.unique(labels)) < 2:
        return LineModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0, 0.0)
    x, good = with_neighbours(features, document), labels[document].astype(np.float64)
    balance = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())[document]
    inside = document[1:] == document[:-1]
    found = np.zeros(x.shape[1] + 4)

    def gradient(parameters: np.ndarray) -> np.ndarray:
        marginal, pairs = forward_backward(x @ parameters[:-4], document, parameters[-4:].reshape(2, 2))
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[:-1][inside].astype(int), target[1:][inside].astype(int)), 1)
        slope = np.concatenate((x.T @ (balance * (target - marginal)), (seen - pairs).ravel())) / len(x)
        return slope - 1e-4 * parameters

    for _ in range(rounds):
        target = good.copy()
        if found.any():
            marginal, _ = forward_backward(x @ found[:-4], document, found[-4:].reshape(2, 2))
            worst = np.full(len(labels), np.inf)
            np.minimum.at(worst, document, marginal)
            target[(good == 0) & (marginal > 0.5) & (marginal > worst[document])] = 1
        found = _climb(gradient, found, steps)
    model = LineModel(found[:-4], found[-4:].reshape(2, 2), 1.0, 0.0)
    means = model.document_means(features, lengths, document)

    def likelihood_slope(p: np.ndarray) -> np.ndarray:
        off = labels - 1 / (1 + np.exp(-np.clip(p[0] * means + p[1], -30, 30)))
        return np.array([(off * means).mean(), off.mean()]) - 1e-5 * p

    slope, shift = _climb(likelihood_slope, np.array([10.0, -5.0]), 400)
    return LineModel(model.weights, model.transition, float(slope), float(shift))


def _lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, begins = utf8_bytes(batch.column(1))
    start, end, document = cut_lines(data, begins)
    return line_features(data, start, end, document), end - start, document


def train(documents: DataFrame, labels: DataFrame, most_rows: int = 4000) -> LineModel:
    """Fit on labelled documents: at most ``most_rows``, by the lowest hashes of their doc_id.

    ``labels`` has doc_id and quality. A document with several labels counts as good if most are.
    """
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(most_rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            features, lengths, document = _lines(batch)
            ends = np.searchsorted(document, np.arange(batch.num_rows), side="right")
            begins = np.concatenate(([0], ends[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(2),
                    pa.array([features[a:b].astype("<f4").tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary()),
                    pa.array([lengths[a:b].astype("<i8").tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary()),
                ],
                ["doc_id", "quality", "features", "lengths"],
            )

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "text", "quality")
        .mapInArrow(measure, "doc_id long, quality int, features binary, lengths binary")
        .toArrow()
        .sort_by("doc_id")
    )
    lengths = [np.frombuffer(x, "<i8") for x in rows.column("lengths").to_pylist()]
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), "<f4").reshape(-1, FEATURES).astype(np.float64)
    document = np.repeat(np.arange(len(lengths)), [len(x) for x in lengths])
    return fit(features, np.concatenate([*lengths, np.zeros(0)]), document, rows.column("quality").to_numpy())


def score_documents(documents: DataFrame, model: LineModel, keep_text: bool = True) -> DataFrame:
    """Add ``score``, 0 to 1, to all columns of ``documents``, or to all but the text."""
    own = documents.select(F.struct(*[c for c in documents.columns if c not in ("text", "score")]).alias("other"), "text")
    kept = own.columns if keep_text else ["other"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(model.scores(*_lines(batch)))], [*kept, "score"])

    return own.mapInArrow(score, own.select(*kept).schema.add("score", "double")).select("other.*", *kept[1:], "score")
