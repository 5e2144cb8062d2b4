"""Repeated passages: remove words that an earlier document already has in the same order, with FM-indexes.

Every run of ``WINDOW`` words is looked up. Runs are dealt to shards by the smallest hash among
their three-word groups, so equal runs meet in one shard wherever they stand, and neighbouring
runs mostly stay together and travel as one segment. Copies of a segment are found by its hash; only
the smallest document's goes on. Each shard builds a compressed full-text index of its segments and
searches it backwards for the runs, last word first. Where very many different segments share a group,
as around a passage that many documents quote, their runs are compared by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.staging import staged
from spreadscan.llm.words import Words, mix, pieces, text_bytes

WINDOW = 13
GROUP = 3
#: What names a row: ids may repeat with different texts.
ROW, ROW_TYPE = ("doc_id", "text_hash"), "doc_id long, text_hash int"
SAME = np.arange(256, dtype=np.uint8)
BASE = 0x9E3779B97F4A7C15


class WaveletMatrix:
    """Counts of a symbol before any position, from one packed bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)])
            self.levels.append((bit, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(size)
        self.base = self._follow(every, np.zeros(size, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word = at >> 6
            rest = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(rest)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._follow(symbols, at) - self.base[symbols]


class PassageIndex:
    """An FM-index of a text of word numbers, sorted as far as a run of ``WINDOW`` words reaches."""

    def __init__(self, text: np.ndarray, size: int):
        n = len(text)
        rank, reach = text.astype(np.int64), 1
        while reach < WINDOW:
            key = rank * (n + size + 1)
            key[:n - reach] += rank[reach:] + 1
            self.suffixes = np.argsort(key, kind="stable")
            key = key[self.suffixes]
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            reach *= 2
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.tree = WaveletMatrix(text[self.suffixes - 1].astype(np.int64), size)

    def find(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin like each run of the indexed text; a run found once only ends its search."""
        word = text[starts + WINDOW - 1]
        low, high = self.first[word], self.first[word + 1]
        left = np.flatnonzero(high - low > 1)
        for step in range(WINDOW - 2, -1, -1):
            word = text[starts[left] + step]
            low[left] = self.first[word] + self.tree.rank(word, low[left])
            high[left] = self.first[word] + self.tree.rank(word, high[left])
            left = left[high[left] - low[left] > 1]
        return low, high


def _cut(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Cut documents into segments of neighbouring runs with the same smallest group hash, some documents at a time.

    Yields the rows' range in the batch, their words, all word hashes, and each segment's group hash, first
    run, end and row.
    """
    data, offsets = text_bytes(batch.column("text"))
    for lo, hi in pieces(offsets):
        words = Words(data, offsets[lo:hi + 1])
        n = len(words.starts) - WINDOW + 1
        if n < 1:
            continue
        word, = words.hashes(words.starts, words.ends, fold=SAME)
        group = mix(word[:-2] + word[1:-1] * np.uint64(3) + word[2:] * np.uint64(7))
        least = group[:n].copy()
        for k in range(1, WINDOW - GROUP + 1):
            np.minimum(least, group[k:n + k], out=least)
        doc = np.repeat(np.arange(hi - lo), words.counts)
        whole = doc[:n] == doc[WINDOW - 1:]
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (doc[1:n] != doc[:n - 1]) | ~whole[:-1]
        begin = np.flatnonzero(new & whole)
        end = np.append(np.flatnonzero(new | ~whole), n)
        yield slice(lo, hi), words, word, least[begin], begin, end[np.searchsorted(end, begin, "right")], doc[begin]


def _range_hashes(word: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words of each range, the same wherever the range stands."""
    up, down = (np.cumprod(np.full(len(word), b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    total = np.append(np.zeros(1, np.uint64), np.cumsum(word * up))
    return mix((total[end] - total[begin]) * down[begin]).view(np.int64)


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group hash, own hash, document, first word and number of runs of every segment."""
    for batch in batches:
        ids, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ROW)
        for rows, words, word, key, begin, end, doc in _cut(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(_range_hashes(word, begin, end + WINDOW - 1)), pa.array(ids[rows][doc]), pa.array(prints[rows][doc]),
                 pa.array((begin - words.first[doc]).astype(np.int32)), pa.array((end - begin).astype(np.int32))],
                ["key", "segment", *ROW, "at", "runs"])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The segments that begin at the places in ``wanted``: documents' ids, text hashes and first words, word hashes, group hash, first run, end."""
    for batch in batches:
        batch = batch.filter(batch.column("wanted").is_valid())
        ids, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ROW)
        wanted = batch.column("wanted")
        for rows, words, word, key, begin, end, doc in _cut(batch):
            places = wanted[rows]
            first = np.repeat(words.first[:-1], places.value_lengths().to_numpy(zero_copy_only=False))
            chosen = np.isin(begin, first + places.flatten().to_numpy())
            doc = doc[chosen]
            yield ids[rows][doc], prints[rows][doc], words.first[doc], word, key[chosen], begin[chosen], end[chosen]


def _segments(shards: int):
    """The words of the wanted segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, prints, first, word, key, begin, end in _wanted(batches):
            size = end - begin + WINDOW - 1
            cuts = np.concatenate([[0], np.cumsum(size)])
            place = np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], size)
            body = (word >> np.uint64(32)).astype("<u4")[place]
            texts = pa.Array.from_buffers(pa.binary(), len(begin), [
                None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(body)])
            yield pa.RecordBatch.from_arrays(
                [pa.array((key % np.uint64(shards)).astype(np.int32)), pa.array(ids), pa.array(prints),
                 pa.array((begin - first).astype(np.int32)), texts], ["shard", *ROW, "at", "words"])
    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and first word of every run of the wanted segments."""
    for ids, prints, first, word, _, begin, end in _wanted(batches):
        size = end - begin
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(_range_hashes(word, at, at + WINDOW)), pa.array(np.repeat(ids, size)),
             pa.array(np.repeat(prints, size)), pa.array((at - np.repeat(first, size)).astype(np.int32))], ["run", *ROW, "at"])


def _repeated(ids: np.ndarray, prints: np.ndarray, at: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """The word ranges of one shard's segments that a smaller doc_id has too. Equal segments are indexed once."""
    number: dict[bytes, int] = {}
    segment = np.fromiter((number.setdefault(t, len(number)) for t in texts), np.int64, len(texts))
    owner = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(owner, segment, ids)
    sizes = np.array([len(t) // 4 for t in number], np.int64)
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])
    values, codes = np.unique(np.frombuffer(b"".join(number), "<u4"), return_inverse=True)
    text = np.zeros(begin[-1], np.int64)  # 0 ends a segment
    inside = np.ones(len(text), bool)
    inside[begin[1:] - 1] = False
    text[inside] = codes + 1
    index = PassageIndex(text, len(values) + 1)
    runs = sizes - WINDOW + 1
    first = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(first[-1]) + np.repeat(begin[:-1] - first[:-1], runs)
    low, high = index.find(text, starts)
    earliest = np.repeat(owner, runs)
    owners = np.append(np.repeat(owner, sizes + 1)[index.suffixes], 0)
    shared = np.flatnonzero(high - low > 1)
    ranges, where = np.unique(np.stack([low[shared], high[shared]], 1), axis=0, return_inverse=True)
    if len(ranges):
        earliest[shared] = np.minimum.reduceat(owners, ranges.ravel())[::2][where.ravel()]
    # Back from distinct segments to each document's own.
    count = runs[segment]
    row = np.repeat(np.arange(len(ids)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    hit = earliest[first[segment][row] + step] < ids[row]
    row, start = row[hit], (at[row] + step)[hit]
    opens = np.ones(len(row), bool)
    opens[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(opens[1:], True) if len(row) else opens
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[opens]]), pa.array(prints[row[opens]]), pa.array(start[opens].astype(np.int32)),
         pa.array((start[last] + WINDOW).astype(np.int32))], [*ROW, "begin", "end"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, parts = None, []

    def done() -> pa.RecordBatch:
        return _repeated(*(np.concatenate([p[i] for p in parts]) for i in range(3)), [t for p in parts for t in p[3]])

    for batch in batches:
        keys = batch.column("shard").to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
            if lo == hi:
                continue
            if parts and keys[lo] != shard:
                yield done()
                parts = []
            shard = keys[lo]
            rows = batch.slice(lo, hi - lo)
            parts.append((*(rows.column(c).to_numpy() for c in (*ROW, "at")), rows.column("words").to_pylist()))
    if parts:
        yield done()


def _texts(docs: DataFrame) -> DataFrame:
    """What both joins by document read, so that Spark shuffles the texts once for the two."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), "text")


def _of_row(ranges: DataFrame, *collected: str) -> DataFrame:
    """The values of each row, under names that a join with the texts keeps apart."""
    return ranges.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        *(F.collect_list(c).alias(c) for c in collected))


def _same_row() -> Column:
    return (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash"))


def repeated_passages(docs: DataFrame, shards: int | None = None, crowd: int = 1000) -> DataFrame:
    """(doc_id, text_hash, begin, end): word ranges, which may overlap, whose every run of 13 words a smaller doc_id has too.

    Words lie between ASCII white space and are compared as they are, by hashes: 64 bits for a whole
    segment or for a run, 32 for each word in an index. Null texts have no words; rows without an id
    take no part. Rows that share an id but not the text are told apart by ``text_hash``, Spark's ``hash`` of the text. More ``shards`` make each index smaller. Equal runs have equal group hashes, so only
    segments whose hash occurs in two documents are compared. A segment that a smaller doc_id has too is
    repeated as a whole and isn't indexed. Groups of over ``crowd`` different segments aren't either; their runs
    are counted by hash, so no task's memory grows with the copies of a passage.
    """
    shards = shards or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _texts(docs)
    keys = rows.where("doc_id IS NOT NULL").mapInArrow(_segment_keys, f"key long, segment long, {ROW_TYPE}, at int, runs int")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    near = staged(keys.join(shared.select("key"), "key", "left_semi"), "shared-segments")
    owners = near.groupBy("key", "segment").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most"))
    copied = owners.where("owner < most").select("segment", "owner")
    marked = staged(near.join(copied, "segment", "left").select(
        "key", *ROW, "at", "runs", F.coalesce(F.col("doc_id") > F.col("owner"), F.lit(False)).alias("copy")), "marked-segments")
    copies = marked.where("copy").select(*ROW, F.col("at").alias("begin"), (F.col("at") + F.col("runs") + WINDOW - 1).alias("end"))
    groups = (owners.groupBy("key").agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.count("*").alias("n"))
              .where("least < most").select("key", (F.col("n") > crowd).alias("crowded")))
    first = marked.where("NOT copy").join(groups, "key")

    def chosen(crowded: bool, how: str) -> DataFrame:
        wanted = _of_row(first.where(F.col("crowded") == crowded), "at").withColumnRenamed("at", "wanted")
        return rows.join(wanted, _same_row(), how).select(*ROW, "text", "wanted")

    indexed = (chosen(False, "left").mapInArrow(_segments(shards), f"shard int, {ROW_TYPE}, at int, words binary")
               .repartition("shard").sortWithinPartitions("shard").mapInArrow(_search, f"{ROW_TYPE}, begin int, end int"))
    runs = staged(chosen(True, "inner").mapInArrow(_runs, f"run long, {ROW_TYPE}, at int"), "crowded-runs")
    earliest = runs.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).where("owner < most")
    counted = runs.join(earliest, "run").where("doc_id > owner").select(
        *ROW, F.col("at").alias("begin"), (F.col("at") + WINDOW).alias("end"))
    return indexed.unionByName(copies).unionByName(counted)


def remove_repeated(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row: the words that are left, joined by single spaces."""
    ranges = _of_row(repeated_passages(docs, shards).select(*ROW, F.struct("begin", "end").alias("range")), "range").select(
        "_id", "_hash", F.col("range.begin").alias("begin"), F.col("range.end").alias("end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            columns = (batch.column("text").cast(pa.binary()).to_pylist(), *(batch.column(c) for c in ("begin", "end")))
            for text, begin, end in zip(*columns):
                words = (text or b"").split()
                if begin.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begin.values.to_numpy(), 1)
                    np.add.at(change, end.values.to_numpy(), -1)
                    keep = np.cumsum(change[:-1]) == 0
                    left = [w for w, k in zip(words, keep.tolist()) if k]
                else:
                    left = words
                texts.append(b" ".join(left))
                total.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return _texts(docs).join(ranges, _same_row(), "left").select("doc_id", "text", "begin", "end").mapInArrow(
        run, "doc_id long, text string, n_words long, n_removed long")
