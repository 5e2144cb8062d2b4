"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in few bits have a common variant half-way. Every distinct
fingerprint emits all variants within half the distance, a shuffle brings equal variants
together, and fingerprints that meet are compared. An odd bit is absorbed by masking: the 64
bits are cut into blocks, and each block in turn is left out of the variants. Of an odd number
of differing bits at least one lies in some block, so without that block the rest is even or less.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.components import components
from spreadscan.llm.staging import staged


def fingerprint(text: bytes, length: int = 3, seed: int = 42) -> int:
    """A bit is set if over half of the text's word shingles, repeats included, have it in their XXH64."""
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[k:] for k in range(length))))) or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[at:at + (1 << 14)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(seed)), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, length: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for every row; null and blank texts have 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = (fingerprint(x or b"", length, seed) for x in texts)
            values = np.fromiter(found, np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _masks(distance: int, blocks: int) -> list[int]:
    """The bits that count: all for an even distance; else all but one block, for each block."""
    full = (1 << 64) - 1
    if distance % 2 == 0:
        return [full]
    cuts = [64 * b // blocks for b in range(blocks + 1)]
    return [full ^ ((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]


def _changes(distance: int, blocks: int) -> Column:
    """What turns a value into its variants: for each mask, the bits to set (the masked ones) and then the bits to flip.

    Setting the masked bits leaves them out and tells the masks apart.
    """
    changes = []
    for mask in _masks(distance, blocks):
        places = [1 << i for i in range(64) if mask >> i & 1]
        flips = [sum(c) for n in range(distance // 2 + 1) for c in combinations(places, n)]
        changes += [F.struct(F.lit(_signed(mask ^ ((1 << 64) - 1))).alias("set"), F.lit(_signed(f)).alias("flip"))
                    for f in flips]
    return F.array(*changes)


def _meeting(u: np.ndarray, v: np.ndarray, distance: int, blocks: int) -> np.ndarray:
    """The one variant, of all that u and v have in common, at which the pair is reported."""
    key = np.zeros_like(u)
    open_ = np.ones(len(u), bool)
    for mask in _masks(distance, blocks):
        rest = (u ^ v) & np.uint64(mask)
        n = np.bitwise_count(rest)
        here = open_ & (n <= distance // 2 * 2)
        middle = u.copy()
        for step in range((distance // 2 * 2 + 1) // 2):
            low = rest & (~rest + np.uint64(1))
            middle = np.where(2 * step < n, middle ^ low, middle)
            rest ^= low
        key[here] = (middle | np.uint64(mask ^ ((1 << 64) - 1)))[here]
        open_ &= ~here
    return key


def _compare(keys: np.ndarray, values: np.ndarray, distance: int, blocks: int) -> pa.RecordBatch:
    """Links between values with equal keys; ``keys`` is sorted."""
    found, lag = [], 1
    at = np.flatnonzero(keys[1:] == keys[:-1])
    while len(at):
        u, v = np.minimum(values[at], values[at + lag]), np.maximum(values[at], values[at + lag])
        near = np.bitwise_count(u ^ v) <= distance
        u, v, key = u[near], v[near], keys[at[near]]
        first = _meeting(u, v, distance, blocks) == key
        found.append((u[first], v[first]))
        lag += 1
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
    u, v = (np.concatenate([np.empty(0, np.uint64), *(f[k] for f in found)]).view(np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def close_pairs(values: DataFrame, distance: int = 3, blocks: int = 3) -> DataFrame:
    """Pairs (u, v) of the distinct numbers in ``fingerprint`` that differ in 1 to ``distance`` bits, each once.

    A number appears in a variant's group once at most and emits over a hundred variants, so no
    group holds more than a small part of the rows, however similar the documents are. Groups are
    read from sorted partitions as a stream.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rest = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            rest = np.concatenate([rest, batch.column("fingerprint").to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last group may go on
            yield _compare(keys[:cut].view(np.uint64), rest[:cut], distance, blocks)
            keys, rest = keys[cut:], rest[cut:]
        yield _compare(keys.view(np.uint64), rest, distance, blocks)

    spread = values.select("fingerprint", F.explode(_changes(distance, blocks)).alias("change")).select(
        "fingerprint", F.col("fingerprint").bitwiseOR(F.col("change.set")).bitwiseXOR(F.col("change.flip")).alias("key"))
    return spread.repartition("key").sortWithinPartitions("key").mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, length: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are linked;
    ``component_id`` is the smallest doc_id that can be reached, the document's own included.
    Blank and null texts share fingerprint 0 and are linked like any others. Null ids never name a
    component, so one of null ids only has a null component_id. Equal fingerprints are merged
    before anything is compared, so any number of copies costs one comparison.
    """
    rows = staged(fingerprints(docs, length, seed), "fingerprints")
    values = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = components(close_pairs(values.select("fingerprint"), distance))
    labelled = values.join(links.toDF("fingerprint", "root"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    names = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    by_value = labelled.join(names, "root").select("fingerprint", "component_id")
    return rows.join(by_value, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, length: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group of near-duplicates, all columns kept.

    Repeated rows of the kept id stay once. Rows without an id can't be told apart and stay all.
    """
    found = near_duplicates(docs, length, distance)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.where("doc_id IS NOT NULL").join(kept, F.col("doc_id") == F.col("_kept")).drop("_kept")
    return rows.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
