"""Token-id files: Huffman-coded blocks that decode independently.

A corpus folder holds two Parquet tables. ``codes`` has (id, length), the canonical code of every
token id, from its count in the whole corpus. ``blocks`` has the documents in id order, in
shards of consecutive ids. A block lists its documents' ids and token counts, the bit offset of
every ``STEP``-th token of each document, and the codes; each document begins at a full byte.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from spreadscan.llm.staging import staged
from spreadscan.llm.words import pieces, text_bytes

STEP = 256
LONGEST = 18
#: Tokens in a block at least, and in a group of blocks that is decoded side by side.
BLOCK, GROUP = 1 << 16, 1 << 20
#: Bytes of text whose words are looked up together, and new words that go to the tokenizer's model at once.
PIECE, MERGED = 1 << 23, 1 << 14
#: How byte-level vocabularies write a space, a line break and those bytes from 127 on that Latin-1 can't print.
SPACE, LINE_BREAK = "\u0120", "\u010a"
#: ASCII marks that are cut off behind a word; an apostrophe may open an ending of its own.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: A word of Latin letters, which may begin with a line break.
LATIN = "^\n?[" + "".join(chr(c) for c in range(0x250) if chr(c).isalpha()) + "]+$"
UNPRINTED = {b: 0x121 + i for i, b in enumerate([*range(127, 161), 173])}


def id_type(vocabulary: int) -> np.dtype:
    """Two bytes for each id, or four for vocabularies of over 65,536."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def text_encoder(tokenizer: Tokenizer, kind: str) -> Callable[[str], bytes]:
    """A function that gives the token ids of a text as the bytes of an array of ``kind``."""
    return lambda text: array(kind, tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class Ends(dict):
    """The token ids of marks behind a word, found when they are first looked up."""

    def __init__(self, whole):
        super().__init__({"": b""})
        self.whole = whole

    def __missing__(self, marks: str) -> bytes:
        ids = self.whole(marks)
        if len(marks) <= 3:  # a bounded number of them
            self[marks] = ids
        return ids


def letter_merger(tokenizer: Tokenizer, kind: np.dtype) -> Callable[[pa.Array], pa.Array]:
    """A function that gives the token ids of Latin words behind a space or line break, with few calls of the tokenizer's model.

    Only the first token of a word has the space in its name, which tells the words' tokens apart. With a line break
    the space is a token of its own, in the place of the line break's.
    """
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = WhitespaceSplit()
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
    line_break = tokenizer.token_to_id(LINE_BREAK)
    names = np.arange(256, dtype="<u2")
    names[list(UNPRINTED)] = list(UNPRINTED.values())
    names[32] = ord(SPACE)

    def merge(words: pa.Array) -> pa.Array:
        ids = []
        for at in range(0, len(words), MERGED):
            text = " " + "\n ".join(words[at:at + MERGED].to_numpy(zero_copy_only=False))
            text = names[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le")
            ids.append(np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, kind))
        ids = np.concatenate(ids)
        first = np.flatnonzero(opens[ids])
        ids[first[pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)]] = line_break
        return _binary(np.append(first, len(ids)) * kind.itemsize, pa.py_buffer(ids))
    return merge


def _binary(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), data])


class WordIds:
    """The token ids of words with the space or line break before them, kept from when they are first looked up.

    Words behind a space are named without it. Tokenizers of this kind cut between letters and the marks
    behind them and never inside Latin letters, so letters go directly to the tokenizer's model. An empty word, or one
    that begins or ends with white space, has no ids of its own.

    The ids of letters are kept apart from the marks behind them, so a word is cheap to find again with other marks.
    Once ``most`` words are kept, all but those of the last look-up are dropped, which bounds the memory.
    """

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype, most: int):
        self.merge, self.most = letter_merger(tokenizer, kind), most
        self.whole = text_encoder(tokenizer, kind.char)  # refers to no words, so these are freed with their last user
        self.ends = Ends(self.whole)
        self.names, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __getitem__(self, name: str) -> bytes | None:
        return self.find(pa.array([name]))[0].as_py()

    def find(self, names: pa.Array) -> pa.Array:
        """The ids of each word, null if it has none of its own."""
        letters = pc.utf8_rtrim(names, MARKS)
        latin = pc.match_substring_regex(letters, LATIN)
        parts = pc.if_else(latin, letters, names).dictionary_encode()
        ids = self.kept(parts.dictionary).take(parts.indices)
        marked = pc.and_(latin, pc.not_equal(pc.binary_length(letters), pc.binary_length(names)))
        if not pc.any(marked).as_py():
            return ids
        ends = [self.ends[name[len(start):]] for name, start in zip(names.filter(marked).to_pylist(), letters.filter(marked).to_pylist())]
        return pc.replace_with_mask(ids, marked, pc.binary_join_element_wise(ids.filter(marked), pa.array(ends, pa.binary()), b""))

    def kept(self, parts: pa.Array) -> pa.Array:
        """The same for different words, Latin letters or others; new ones are added to those that are kept."""
        places = pc.index_in(parts, self.names)
        new = parts.filter(places.is_null())
        if not len(new):
            return self.ids.take(places)
        latin = pc.match_substring_regex(new, LATIN)
        letters, others = new.filter(latin), new.filter(pc.invert(latin))
        found = [self.ids, self.merge(letters)] if len(letters) else [self.ids]
        names, ids = pa.concat_arrays([self.names, letters, others]), pa.concat_arrays(
            [*found, pa.array(map(self.other, others.to_pylist()), pa.binary())])
        result = ids.take(pc.index_in(parts, names))
        self.names, self.ids = (names, ids) if len(names) <= self.most else (parts, result)
        return result

    def other(self, name: str) -> bytes | None:
        """The ids of a word that isn't made of Latin letters."""
        word = name.removeprefix("\n")
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self.whole(name if name.startswith("\n") else f" {name}")


class WordEncoder:
    """Token ids of texts. A byte-level tokenizer cuts before each single space or line break, so words are encoded once and kept.

    See :class:`WordIds` for ``most``.
    """

    def __init__(self, definition: str, most: int = 1_000_000):
        tokenizer, settings = Tokenizer.from_str(definition), json.loads(definition)
        self.type = id_type(tokenizer.get_vocab_size())
        self.words = WordIds(tokenizer, self.type, most)
        cutter = settings.get("pre_tokenizer") or {}
        added = [t["content"] for t in settings.get("added_tokens") or []]
        self.by_word = (cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not settings.get("normalizer")
                        and None not in map(tokenizer.token_to_id, (SPACE, LINE_BREAK))
                        and not any(t.isalpha() or " " in t for t in added))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as bytes of :func:`id_type`."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The same for a column of texts, each with ``end`` behind; null counts as empty.

        Every different word is looked up once, however often it occurs in the column.
        """
        texts, whole = texts.fill_null("").cast(pa.string()), self.words.whole
        if not self.by_word or not len(texts):
            return pa.array([whole(t) + end for t in texts.to_pylist()], pa.binary())
        # A line break opens a word as a space does; several in a row stay inside one.
        opened = pc.replace_substring(pc.replace_substring(texts, "\n", " \n"), " \n \n", "\n\n")
        words = pc.split_pattern(opened, " ")
        begins = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        # No space stands before a text's first word, so it has ids of its own.
        firsts = words.values.take(pa.array(begins[:-1])).dictionary_encode()
        places = coded.indices.to_numpy().copy()
        places[begins[:-1]] = firsts.indices.to_numpy() + len(coded.dictionary)
        opening = [None if first[-1:].isspace() else whole(first) for first in firsts.dictionary.to_pylist()]
        ids = pa.concat_arrays([self.words.find(coded.dictionary), pa.array(opening, pa.binary())])

        # Several spaces in a row are cut together: such a text is encoded whole, in the place of its first word.
        more, unknown = [end, b""], ids.is_null().to_numpy(zero_copy_only=False)
        for text in np.flatnonzero(np.logical_or.reduceat(unknown[places], begins[:-1])).tolist():
            places[begins[text]:begins[text + 1]] = len(ids) + 1
            places[begins[text]] = len(ids) + len(more)
            more.append(whole(texts[text].as_py()))
        places = np.insert(places, begins[1:], len(ids))
        _, offsets, data = pa.concat_arrays([ids, pa.array(more, pa.binary())]).take(pa.array(places)).buffers()
        return _binary(np.frombuffer(offsets, np.int32)[begins + np.arange(len(begins))], data)


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """The tasks of one Python worker share the words that they have met, until :func:`write_corpus` has all ids."""
    return WordEncoder(definition)


def tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, with ``end_id`` behind; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.array([end_id], encoder.type).tobytes()
        for batch in batches:
            for lo, hi in pieces(text_bytes(batch.column("text"))[1], PIECE):
                ids = encoder.encode_all(batch.column("text")[lo:hi], end)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[lo:hi], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for the given counts (package-merge); 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of over {longest} bits")
    by_count = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[by_count].astype(np.float64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        n = int(flags[:take].sum())
        lengths[by_count[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, then by id. The lengths alone define them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        self.order = used[np.lexsort((used, lengths[used]))]
        self.longest = int(lengths.max(initial=1))
        spans = np.int64(1) << (self.longest - lengths[self.order])
        starts = np.concatenate([[0], np.cumsum(spans)[:-1]]) if len(used) else np.empty(0, np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (starts >> (self.longest - lengths[self.order])).astype(np.uint64)
        self.spans = spans

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The packed codes of documents that begin at ``first`` (one more entry at the end).

        Returns all bytes, the byte at which each document begins, and the bit offset of every token
        within its document.
        """
        sizes = self.lengths[ids]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        inside = sums[:-1] - np.repeat(sums[first[:-1]], np.diff(first))
        begins = np.concatenate([[0], np.cumsum((np.diff(sums[first]) + 7) // 8)])
        at = inside + 8 * np.repeat(begins[:-1], np.diff(first))
        word = at >> 5
        bits = self.codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
        n = int(begins[-1]) // 4 + 3
        # Codes never overlap, so adding them up is setting their bits; sums stay below 2**32 and exact.
        high = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), n)
        high[1:] += np.bincount(word, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), n)[:-1]
        return high.astype(">u4").view(np.uint8)[:begins[-1]], begins, inside

    def decode(self, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts[i]`` ids from bit ``offsets[i]`` on, for all runs side by side, one table look-up for each id."""
        ids, sizes = np.repeat(self.order, self.spans), np.repeat(self.lengths[self.order], self.spans)
        data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        by_size = np.argsort(-counts, kind="stable")
        at, ends = offsets[by_size].copy(), np.concatenate([[0], np.cumsum(counts)])
        goal, left = ends[:-1][by_size], counts[by_size]
        out = np.empty(ends[-1], np.uint32)
        drop = np.uint32(32 - self.longest)
        for step in range(int(counts.max(initial=0))):
            n = int(np.searchsorted(-left, -step))  # runs with more than ``step`` ids
            now = at[:n]
            code = (window[now >> 3] << (now & 7).astype(np.uint32)) >> drop
            out[goal[:n] + step] = ids[code]
            at[:n] += sizes[code]
        return out


BLOCK_SCHEMA = ("shard int, before long, n_ids long, doc_ids array<long>, n_tokens array<long>, begins array<long>, "
                "marks array<long>, codes binary")


def _blocks(lengths: np.ndarray, kind: np.dtype):
    """Encode the documents of sorted shards into blocks of at least ``BLOCK`` tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, shard, before, docs, texts, size = Codebook(lengths), None, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), kind).astype(np.int64)
            counts = np.array([len(t) // kind.itemsize for t in texts], np.int64)
            first = np.concatenate([[0], np.cumsum(counts)])
            codes, begins, inside = book.encode(ids, first)
            place = np.arange(len(ids)) - np.repeat(first[:-1], counts)
            row = {"shard": int(shard), "before": before, "n_ids": len(ids), "doc_ids": docs, "n_tokens": counts,
                   "begins": begins[:-1], "marks": inside[place % STEP == 0], "codes": codes.tobytes()}
            types = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 4, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for key, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids"))):
                if docs and (key != shard or size >= BLOCK):
                    yield block()
                    before, docs, texts, size = before + size, [], [], 0
                if key != shard:
                    shard, before = key, 0
                docs.append(doc)
                texts.append(ids)
                size += len(ids) // kind.itemsize
        if docs:
            yield block()
    return run


def write_corpus(docs: DataFrame, path: str, definition: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the corpus to the new folder ``path``.

    ``definition`` is the tokenizer's JSON text. Documents lie in ascending doc_id order, null
    ids first; rows that share an id stay apart, in the order of their tokens. The code is made
    from the counts of all ids in the corpus: one number for each vocabulary entry reaches the
    Spark driver, however large the corpus is.
    """
    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = id_type(vocabulary)
    rows = staged(tokenized(docs, definition, end_id), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # all texts are encoded; the words would only fill the worker's memory
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            _, offsets, data = batch.column("ids").buffers()
            lo, hi = np.frombuffer(offsets, np.int32)[[batch.column("ids").offset, batch.column("ids").offset + batch.num_rows]]
            ids = np.frombuffer(data or b"", np.uint8)[lo:hi].view(kind)
            for at in range(0, len(ids), GROUP):  # counting widens ids to eight bytes each
                total += np.bincount(ids[at:at + GROUP], minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[found["id"]] = found["n"]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pa.table({"id": used, "length": lengths[used]})).write.parquet(f"{path}/codes")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), "right"))

    (rows.withColumn("shard", shard_of(F.coalesce("doc_id", F.lit(-1 << 63)))).repartitionById(len(cuts) + 1, "shard")
     .sortWithinPartitions("shard", "doc_id", "ids").mapInArrow(_blocks(lengths, kind), BLOCK_SCHEMA)
     .write.parquet(f"{path}/blocks"))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: its place in the corpus and its ids, 32 bits each, little-endian.

    Blocks decode independently, so a lost task repeats only its own. The code lengths and the
    token count of each shard reach the Spark driver.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.int64)
    lengths[codes["id"]] = codes["length"]
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).toPandas().sort_values("shard")
    starts = dict(zip(totals["shard"], totals["n"].cumsum() - totals["n"]))

    def decode(book: Codebook, rows: list[dict]) -> pa.RecordBatch:
        data = np.concatenate([np.frombuffer(r["codes"], np.uint8) for r in rows])
        base = np.cumsum([0] + [len(r["codes"]) for r in rows[:-1]])
        counts = np.concatenate([r["n_tokens"] for r in rows]).astype(np.int64)
        begins = np.concatenate([np.add(r["begins"], b) for r, b in zip(rows, base)])
        runs = -(-counts // STEP)
        turn = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        offsets = np.concatenate([r["marks"] for r in rows]) + 8 * np.repeat(begins, runs)
        ids = book.decode(data, offsets, np.minimum(STEP, np.repeat(counts, runs) - STEP * turn))
        firsts = [starts[r["shard"]] + r["before"] + np.cumsum(r["n_tokens"]) - r["n_tokens"] for r in rows]
        cuts = pa.array(np.concatenate([[0], 4 * np.cumsum(counts)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([d for r in rows for d in r["doc_ids"]], pa.int64()), pa.array(np.concatenate(firsts)),
             pa.array(counts), pa.Array.from_buffers(pa.binary(), len(counts), [None, cuts.buffers()[1],
                                                                             pa.py_buffer(ids.astype("<u4"))])],
            ["doc_id", "start", "n_tokens", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, rows, size = Codebook(lengths), [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                rows.append(batch.slice(i, 1).to_pylist()[0])
                size += rows[-1]["n_ids"]
                if size >= GROUP:
                    yield decode(book, rows)
                    rows, size = [], 0
        if rows:
            yield decode(book, rows)

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
