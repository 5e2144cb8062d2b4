"""Held-out folds, labelled documents, and models that Spark tasks learn together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parameter rows that travel together.
BLOCK = 256
#: Bits of the table that tells which ids may have a label, at most: 8 for each label up to 4 million labels.
MOST_BITS = 1 << 25


def held_out(doc_id: Column) -> Column:
    """One document in three, chosen by the CRC-32 of its id, is never learned from; null ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def place(doc_id: Column) -> Column:
    """A fixed place from 0 to 1 for every id, by its hash."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / (1 << 30)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *columns: str,
                    part: tuple[float, float] = (0.0, 1.0), dealt: bool = False) -> DataFrame:
    """All training documents whose :func:`place` lies in ``part``, as (doc_id, text, label) and further ``columns`` of ``docs``.

    Separate parts share no document. A repeated id counts once (its highest label); null ids and null labels take no part.
    If ``dealt``, documents form even shares by id, whatever files they lie in and however Spark joins them.
    """
    at = place(F.col("doc_id"))
    marked = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")) & (at >= part[0]) & (at < part[1])))
    chosen = marked.groupBy("doc_id").agg(F.max("label").alias("label"))
    docs = docs.select("doc_id", "text", *columns)
    if docs.schema["doc_id"].dataType == labels.schema["doc_id"].dataType:  # else equal ids have different hashes
        docs = maybe_among(docs, marked, 8 * labels.count())
    return (docs.repartition("doc_id") if dealt else docs).join(chosen, "doc_id")


def maybe_among(docs: DataFrame, ids: DataFrame, bits: int) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others, so that a join with ``ids`` moves fewer texts.

    Every id sets one of about ``bits`` bits, chosen by its hash. The table of bits is small enough for every task.
    """
    bits = min(MOST_BITS, 1 << max(10, bits.bit_length()))
    at = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    word, bit = F.shiftright(at, 6), (at % 64).cast("int")
    table = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return docs.join(F.broadcast(table), (word == table["word"]) & (F.bit_get(table["bits"], bit) == 1), "left_semi")


def learned_together(rows: DataFrame, start: np.ndarray,
                     learn: Callable[[Iterator[pa.RecordBatch], np.ndarray], int]) -> np.ndarray:
    """The parameters ``start``, a matrix, after every task has learned from its own share of ``rows``.

    ``learn`` changes a task's copy of the matrix and returns how many documents it saw. Each matrix row becomes the
    mean over the tasks that changed it, weighted by their documents. Spark adds them up, so the Spark driver gets one
    matrix, however many tasks there are.
    """
    names = [f"v{k}" for k in range(start.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = start.copy()
        n = learn(batches, own)
        ids = np.flatnonzero((own != start).any(1))
        blocks, first = np.unique(ids // BLOCK, return_index=True)
        cuts = pa.array(np.append(first, len(ids)), pa.int32())
        columns = [(ids % BLOCK).astype(np.int16), *own[ids].T.astype(np.float32)]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(np.full(len(blocks), n, np.int64)),
                                          *(pa.ListArray.from_arrays(cuts, pa.array(c)) for c in columns)],
                                         ["block", "n", "place", *names])

    # Blocks are dealt out as they are, which takes half the space of single rows, and taken apart where they are added up.
    schema = "block int, n long, place array<smallint>, " + ", ".join(f"{v} array<float>" for v in names)
    single = rows.mapInArrow(run, schema).repartition("block").select("block", "n", F.inline(F.arrays_zip("place", *names)))
    sums = [(F.sum(F.col(v) * F.col("n").cast("double")) / F.sum("n")).alias(v) for v in names]
    found = single.groupBy("block", "place").agg(*sums).toArrow()
    learned = start.copy()
    ids = found["block"].to_numpy().astype(np.int64) * BLOCK + found["place"].to_numpy()
    # Sums of doubles depend on their order in the last digits, which single precision leaves out.
    learned[ids] = np.stack([found[v].to_numpy() for v in names], 1).astype(np.float32)
    return learned
