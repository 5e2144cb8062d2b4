"""Document quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.samples import labelled_sample, learned_together, place
from spreadscan.llm.words import Words, pieces, text_bytes

#: Letters as "a" or "A", digits as "0", other characters as they are.
SHAPES = np.array([65 if 65 <= c < 91 else 97 if 97 <= c < 123 or c > 127 else 48 if 48 <= c < 58 else c
                   for c in range(256)], np.uint8)
BUCKETS = 1 << 18
#: Shares of n-grams are small; this factor lets weights of ordinary size express them.
SCALE = 10.0


def ngrams(words: Words) -> np.ndarray:
    """Three n-gram buckets for each word: the word with its ending's shape, the pair with the next word.

    A pair of equal words falls into one bucket of its own, whatever the word, so repetition is
    recognised in words never seen before.
    """
    word, = words.hashes(words.starts, words.ends)
    tail, = words.hashes(np.maximum(words.starts, words.ends - 3), words.ends, fold=SHAPES)
    pair = word.copy()
    pair[:-1] = word[:-1] * np.uint64(3) + word[1:]
    pair[:-1][word[:-1] == word[1:]] = 1
    last = words.first[1:][words.counts > 0] - 1
    pair[last] = word[last]
    return np.stack([word, tail + np.uint64(7), pair], 1) % np.uint64(BUCKETS)


def _document_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for lo, hi in pieces(offsets):
            words = Words(data, offsets[lo:hi + 1])
            grams = ngrams(words).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(words.first * 3, pa.int32()), pa.array(grams.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label")[lo:hi], lists], ["label", "grams"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 3000, passes: int = 4,
          rate: float = 0.3, l1: float = 0.002, l2: float = 0.1) -> np.ndarray:
    """Weights by bucket, the intercept last, learned from all labelled documents.

    The Spark driver begins with several passes over about ``limit`` documents, of which it gets the bucket numbers.
    Spark tasks then go on over all other documents, each over its own, and their results are averaged.
    Without a labelled document all weights are zero and every score is 0.5.
    """
    def vector(grams: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids, n = np.unique(grams.values.to_numpy(), return_counts=True)
        return np.append(ids, BUCKETS), np.append(SCALE * n / max(1, n.sum()), 1.0)

    def step(state: np.ndarray, ids: np.ndarray, x: np.ndarray, target: int) -> None:
        z, n = state[ids].T
        w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
        gradient = (_sigmoid(w @ x) - target) * x
        grown = n + gradient**2
        state[ids] = np.stack([z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w, grown], 1)

    def go_on(batches: Iterator[pa.RecordBatch], state: np.ndarray) -> int:
        seen = 0
        for batch in _document_ngrams(batches):
            for grams, target in zip(batch.column("grams"), batch.column("label").to_numpy()):
                step(state, *vector(grams), target)
            seen += batch.num_rows
        return seen

    sample = labelled_sample(docs, labels, label)
    n_docs = sample.count()
    first = place(F.col("doc_id")) < min(1.0, limit / max(1, n_docs))
    rows = sample.where(first).select("text", "label").mapInArrow(_document_ngrams, "label int, grams array<int>").toArrow()
    target, vectors = rows["label"].to_numpy(), [vector(grams) for grams in rows["grams"]]
    state, weights = np.zeros((BUCKETS + 1, 2)), np.zeros(BUCKETS + 1)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            step(state, *vectors[i], target[i])
    if n_docs > limit:
        others = labelled_sample(docs, labels, label, dealt=True).where(~first)
        state = learned_together(others.select("text", "label"), state, go_on)
    total, square = state.T
    used = np.abs(total) > l1
    weights[used] = (np.sign(total) * l1 - total)[used] / ((1 + np.sqrt(square[used])) / rate + l2)
    return weights.astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from its whole text.

    The score is the probability of label 1. Empty, blank and null texts get the intercept's
    score. Repeated rows are scored each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores = np.empty(batch.num_rows)
            for lo, hi in pieces(offsets):
                words = Words(data, offsets[lo:hi + 1])
                sums = np.append(0.0, np.cumsum(weights[ngrams(words)].sum(1, dtype=np.float64)))
                dots = np.diff(sums[words.first]) * SCALE / np.maximum(1, 3 * words.counts)
                scores[lo:hi] = _sigmoid(dots + weights[BUCKETS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
