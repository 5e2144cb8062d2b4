"""Toxic text: a small convolutional classifier over hashed word embeddings, trained with numpy."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.samples import labelled_sample, learned_together, place
from spreadscan.llm.words import NOT_LETTERS, Words, pieces, text_bytes

BUCKETS = 1 << 14
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 12
#: A word is the sum of three embeddings: the whole word's and those of its first bytes, which inflected forms share.
STEMS = (4, 8)
PARTS = 1 + len(STEMS)
PAD = PARTS * BUCKETS
#: Parts of the labelled documents' hash range: a classifier that is to be calibrated learns from the first only.
LEARNED, CALIBRATED = (0.0, 0.7), (0.7, 1.0)


@dataclass
class Classifier:
    """Embeddings (a table for each part of a word, and the zero row of the padding), one filter bank for each width, output weights."""

    embeddings: np.ndarray
    banks: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float
    #: Scores from which a text counts as toxic, by language; the key None holds for every other language.
    thresholds: dict = field(default_factory=lambda: {None: 0.7})


def word_buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of all words, one for each part, with padding behind every document, and each document's range."""
    parts = words.hashes(words.starts, words.ends, *(np.minimum(words.starts + n, words.ends) for n in STEMS))
    n, gap = len(words.counts), len(WIDTHS)
    doc = np.repeat(np.arange(n), words.counts)
    rows = np.full((len(doc) + gap * (n + 1), PARTS), PAD, np.int64)
    at = np.arange(len(doc)) + gap * doc
    for k, part in enumerate(parts):
        rows[at, k] = part % np.uint64(BUCKETS) + np.uint64(k * BUCKETS)
    begin = words.first[:-1] + gap * np.arange(n)
    return rows, begin, begin + np.maximum(1, words.counts)


def _document_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for lo, hi in pieces(offsets):
            rows, begin, end = word_buckets(Words(data, offsets[lo:hi + 1], NOT_LETTERS))
            lists = pa.array([rows[a:b].ravel().astype(np.int32) for a, b in zip(begin, end)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label")[lo:hi], lists], ["label", "rows"])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 4000, passes: int = 6,
          rate: float = 0.05, part: tuple[float, float] = (0.0, 1.0)) -> Classifier:
    """Learn from all labelled documents of a ``part`` of the hash range by AdaGrad on batches of 32.

    The Spark driver makes a first classifier in several passes over about ``limit`` documents, of which it gets the
    embedding row numbers. Spark tasks then go on with it over all other documents, each over its own, and their
    results are averaged. Embeddings start near zero, so words that were never seen in training say nothing.

    Without labelled documents the classifier gives every text the same low score.
    """
    rng = np.random.default_rng(11)
    net = Classifier(rng.normal(0, 0.002, (PAD + 1, SIZE)), [rng.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS],
                     np.zeros((len(WIDTHS), FILTERS)), rng.normal(0, 0.3, (len(WIDTHS), FILTERS)), -2.0)
    net.embeddings[PAD] = 0
    rows = labelled_sample(docs, labels, label, part=part)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n, toxic = sum(sizes.values()), sizes.get(1, 0)
    first = place(F.col("doc_id")) < part[0] + (part[1] - part[0]) * min(1.0, limit / max(1, n))
    table = rows.where(first).select("text", "label").mapInArrow(_document_buckets, "label int, rows array<int>").toArrow()
    target = table["label"].to_numpy()
    texts = [x.values.to_numpy().reshape(-1, PARTS) for x in table["rows"]]
    squares = [np.full_like(net.embeddings, 1e-2), [np.full_like(b, 1e-2) for b in net.banks],
               np.full_like(net.biases, 1e-2), np.full_like(net.output, 1e-2), 1e-2]
    toxic_weight = max(1.0, sizes.get(0, 0) / max(1, toxic) / 3)
    weight = np.where(target == 1, toxic_weight, 1.0)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            _step(net, squares, [texts[i] for i in order[at:at + 32]], target[order[at:at + 32]],
                  weight[order[at:at + 32]], rate)
    if n <= limit:
        return net

    def go_on(batches: Iterator[pa.RecordBatch], matrix: np.ndarray) -> int:
        own, steps, seen = _from_matrix(matrix), copy.deepcopy(squares), 0
        for batch in _document_buckets(batches):
            target = batch.column("label").to_numpy()
            texts = [x.values.to_numpy().reshape(-1, PARTS) for x in batch.column("rows")]
            for at in range(0, len(texts), 32):
                goal = target[at:at + 32]
                _step(own, steps, texts[at:at + 32], goal, np.where(goal == 1, toxic_weight, 1.0), rate)
            seen += len(texts)
        matrix[:] = _to_matrix(own)
        return seen

    others = labelled_sample(docs, labels, label, part=part, dealt=True).where(~first)
    return _from_matrix(learned_together(others.select("text", "label"), _to_matrix(net), go_on))


def _to_matrix(net: Classifier) -> np.ndarray:
    """All parameters in rows of ``SIZE``, the embeddings first."""
    others = np.concatenate([*(b.ravel() for b in net.banks), net.biases.ravel(), net.output.ravel(), [net.intercept]])
    return np.concatenate([net.embeddings, np.pad(others, (0, -len(others) % SIZE)).reshape(-1, SIZE)])


def _from_matrix(matrix: np.ndarray) -> Classifier:
    shapes = [*((w, SIZE, FILTERS) for w in WIDTHS), (len(WIDTHS), FILTERS), (len(WIDTHS), FILTERS), (1,)]
    ends = np.cumsum([np.prod(s) for s in shapes])
    *banks, biases, output, intercept = (v.reshape(s).copy() for v, s in zip(np.split(matrix[PAD + 1:].ravel(), ends), shapes))
    return Classifier(matrix[:PAD + 1].copy(), banks, biases, output, float(intercept[0]))


def _step(net: Classifier, squares: list, texts: list[np.ndarray], target: np.ndarray, weight: np.ndarray,
          rate: float) -> None:
    gap = len(WIDTHS)
    rows = np.concatenate([np.concatenate([t, np.full((gap, PARTS), PAD)]) for t in texts])
    begin = np.cumsum([0] + [len(t) + gap for t in texts[:-1]])
    words = net.embeddings[rows].sum(1)
    pooled = np.empty((len(texts), len(WIDTHS), FILTERS))
    best = np.empty(pooled.shape, np.int64)
    for j, width in enumerate(WIDTHS):
        values = sum(words[k:len(words) - gap + k] @ net.banks[j][k] for k in range(width)) + net.biases[j]
        for i, (start, text) in enumerate(zip(begin, texts)):
            part = values[start:start + len(text)]
            best[i, j] = start + part.argmax(0)
            pooled[i, j] = part.max(0)
    active = np.maximum(pooled, 0)
    error = weight * (_sigmoid((active * net.output).sum((1, 2)) + net.intercept) - target) / len(texts)
    back = error[:, None, None] * net.output * (pooled > 0)
    grads = [np.zeros_like(net.embeddings[:0]), [], back.sum(0), (error[:, None, None] * active).sum(0)]
    touched, moves = [], []
    for j, width in enumerate(WIDTHS):
        bank = np.zeros_like(net.banks[j])
        for k in range(width):
            seen = best[:, j] + k
            bank[k] = np.einsum("if,ifs->sf", back[:, j], words[seen])
            moves += [np.einsum("if,sf->ifs", back[:, j], net.banks[j][k]).reshape(-1, SIZE)] * PARTS
            touched += list(rows[seen.ravel()].T)
        grads[1].append(bank)
    ids, where = np.unique(np.concatenate(touched), return_inverse=True)
    moved = np.zeros((len(ids), SIZE))
    np.add.at(moved, where, np.concatenate(moves))
    moved[ids == PAD] = 0
    squares[0][ids] += moved**2
    net.embeddings[ids] -= rate * moved / np.sqrt(squares[0][ids])
    for j, bank in enumerate(grads[1]):
        squares[1][j] += bank**2
        net.banks[j] -= rate * bank / np.sqrt(squares[1][j])
    squares[2] += grads[2]**2
    net.biases -= rate * grads[2] / np.sqrt(squares[2])
    squares[3] += grads[3]**2
    net.output -= rate * grads[3] / np.sqrt(squares[3])
    squares[4] += error.sum()**2
    net.intercept -= rate * error.sum() / np.sqrt(squares[4])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scorer(net: Classifier):
    """A function that scores a string column.

    A filter's answer to a word depends on the word's buckets alone, so the answers are computed
    once for each bucket and looked up.
    """
    answers = np.concatenate([net.embeddings @ bank[k] for bank in net.banks for k in range(len(bank))], 1)
    answers = answers.astype(np.float32)
    biases, output, intercept = net.biases.astype(np.float32), net.output, net.intercept

    def scores(column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        found = np.empty(len(column))
        for lo, hi in pieces(offsets, 1 << 18):
            rows, begin, end = word_buckets(Words(data, offsets[lo:hi + 1], NOT_LETTERS))
            parts = answers[rows[:, 0]]
            for k in range(1, PARTS):
                parts += answers[rows[:, k]]
            total, column_, n = intercept, 0, len(rows) - len(WIDTHS)
            ranges = np.stack([begin, end], 1).ravel()
            for j, width in enumerate(WIDTHS):
                values = parts[:n, column_:column_ + FILTERS].copy()
                for k in range(1, width):
                    values += parts[k:n + k, column_ + k * FILTERS:column_ + (k + 1) * FILTERS]
                column_ += width * FILTERS
                pooled = np.maximum.reduceat(values, ranges)[::2] + biases[j]
                total = total + np.maximum(pooled, 0) @ output[j]
            found[lo:hi] = _sigmoid(total)
        return found
    return scores


def score(docs: DataFrame, net: Classifier, *keep: str) -> DataFrame:
    """(doc_id, score, kept columns) for every row of ``docs``, from its whole text.

    Null, empty and wordless texts are scored as one blank word.
    """
    scores = _scorer(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("doc_id"), pa.array(scores(batch.column("text"))), *(batch.column(c) for c in keep)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", *keep])

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([f"doc_id {types['doc_id']}", "score double", *(f"`{c}` {types[c]}" for c in keep)])
    return docs.select("doc_id", "text", *keep).mapInArrow(run, schema)


def remove_toxic(docs: DataFrame, net: Classifier) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose score lies below the threshold of their language."""
    scores, thresholds = _scorer(net), net.thresholds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = [thresholds.get(lang, thresholds[None]) for lang in batch.column("lang").to_pylist()]
            yield batch.filter(pa.array(scores(batch.column("text")) < np.array(limits, np.float64)))

    return docs.mapInArrow(run, docs.schema)


def calibrate(docs: DataFrame, labels: DataFrame, net: Classifier, label: str = "toxic", precision: float = 0.98,
              least: int = 20) -> dict:
    """The lowest threshold for each language at which ``precision`` of the rejected documents are toxic.

    Uses all labelled training documents of the part ``CALIBRATED``, which ``net`` must not have
    learned from: on known texts precision looks better than it is. Languages with fewer than ``least`` toxic
    ones share the threshold of all (key None), as do null languages. Thresholds are multiples of 0.0001 from 0.5 to 0.9.
    """
    rows = score(labelled_sample(docs, labels, label, "lang", part=CALIBRATED), net, "label", "lang")
    table = rows.groupBy("lang", F.floor(F.col("score") * 10_000).alias("score")).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).toPandas()

    def lowest(part) -> float:
        part = part.groupby("score")[["toxic", "n"]].sum().sort_index(ascending=False)
        good = part.index[part["toxic"].cumsum() >= precision * part["n"].cumsum()]
        return float(np.clip(good[-1] / 10_000 if len(good) else 0.9, 0.5, 0.9))

    found = {lang: lowest(part) for lang, part in table.groupby("lang") if part["toxic"].sum() >= least}
    return {None: lowest(table) if len(table) else 0.7} | found
