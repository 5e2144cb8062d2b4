"""Document quality by weak supervision: simple rules vote or abstain, and what they agree on tells how far to trust each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.words import Words, blocks, mix, pieces, text_bytes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_small", "n_lines", "n_dup_lines", "n_repeat_words"]
BYTES = np.arange(256)
WORD_CHARS = ~np.isin(BYTES, [32, 9, 10, 11, 12, 13]) & ((BYTES & 0xC0) != 0x80)
SYMBOLS = np.isin(BYTES, list(b"#*$%&|<>"))
CAPITALS = (BYTES >= 65) & (BYTES <= 90)
#: Small Latin letters, and the first byte of every other character beyond ASCII.
SMALL = ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 0xC0)
BLANK = b" \t\n\r\x0b\x0c"
AS_IS = np.arange(256, dtype=np.uint8)

#: For each rule: the measure, from where on it speaks for the document (None: never), and from where on against it.
RULES = {
    "letters": (("n_small", "word_chars"), 0.92, 0.80),
    "repeated_words": (("n_repeat_words", "n_words"), None, 0.30),
    "symbols": (("n_symbols", "n_words"), None, 0.10),
    "capitals": (("n_capitals", "word_chars"), None, 0.30),
    "repeated_lines": (("n_dup_lines", "n_lines"), None, 0.50),
    "word_length": (("word_chars", "n_words"), None, 15.0),
}


def _repeated(hashes: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
    """Words of each document inside three-word windows that occur at least twice in it."""
    if len(hashes) < 3:
        return np.zeros(n_docs, np.int64)
    first = hashes * np.uint64(3) + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    windows = mix(mix(mix(first[:-2]) + hashes[1:-1]) + hashes[2:])
    whole = np.flatnonzero(docs[:-2] == docs[2:])
    order = whole[np.argsort(windows[whole])]
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    return np.bincount(docs[covered], minlength=n_docs)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANK)]
    return len(lines), len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        out = np.zeros((len(COUNTS), batch.num_rows), np.int64)
        for lo, hi in pieces(offsets):
            hashes, docs = [], []
            for part in blocks(data, offsets[lo:hi + 1]):
                words = Words(data, part)
                out[0, lo:hi] += words.counts
                hashes += words.hashes(words.starts, words.ends, fold=AS_IS)
                docs.append(np.repeat(np.arange(hi - lo), words.counts))
                for row, kind in enumerate((WORD_CHARS, SYMBOLS, CAPITALS, SMALL), 1):
                    sums = np.concatenate([[0], np.cumsum(kind[words.data])])
                    out[row, lo:hi] += np.diff(sums[part - part[0]])
            if hashes:
                out[7, lo:hi] = _repeated(np.concatenate(hashes), np.concatenate(docs), hi - lo)
        for i in range(batch.num_rows):
            out[5:7, i] = _lines(data[offsets[i]:offsets[i + 1]].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out)], ["doc_id", *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id and COUNTS) for every row of ``docs``, from its whole text; a null text counts as empty.

    Words lie between ASCII white space. Characters are code points. A line repeats if it equals an
    earlier line of the text and has a word; a word repeats if it lies in three consecutive words that
    the text has twice or more.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of counts: 1 for the document, 0 against it, -1 if it can't tell."""
    out = {}
    for name, ((part, whole), good, bad) in RULES.items():
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        rising = good is not None and good > bad
        vote = F.when(share <= bad if rising else share >= bad, 0)
        if good is not None:
            vote = vote.when(share >= good if rising else share <= good, 1)
        out[name] = vote.otherwise(-1).alias(name)
    return out


def fit(counts: DataFrame, rounds: int = 500) -> dict[str, float]:
    """How often each rule is right when it votes, estimated from all documents by expectation-maximisation.

    No labels are used: a rule that agrees with the others earns trust. Documents enter as counts of their
    vote patterns, of which there are at most 3^6. Before any vote a document is as likely good as bad. At the start
    each rule is right nine times in ten, and ten imaginary votes of that kind keep every estimate
    below 1, also for a rule that never votes and for an empty table. A rule that the others contradict
    can lose its weight, but its votes never count the other way round.
    """
    names = list(RULES)
    patterns = counts.select(*votes().values()).groupBy(*names).count().collect()
    vote = np.array([[r[n] for n in names] for r in patterns]).reshape(-1, len(names))
    weight = np.array([r["count"] for r in patterns], float)
    right = np.full(len(names), 0.9)
    for _ in range(rounds):
        odds = ((vote == 1) * 1.0 - (vote == 0)) @ np.log(right / (1 - right))
        good = 1 / (1 + np.exp(-odds))
        agreed = (weight * good) @ (vote == 1) + (weight * (1 - good)) @ (vote == 0)
        before, right = right, np.maximum((agreed + 9) / (weight @ (vote >= 0) + 10), 0.5)
        if np.abs(right - before).max(initial=0) < 1e-9:
            break
    return dict(zip(names, right.tolist()))


def probability(right: dict[str, float]) -> Column:
    """The probability that a row of counts belongs to a good document, given all votes."""
    odds = F.lit(0.0)
    for name, vote in votes().items():
        trust = float(np.log(right[name] / (1 - right[name])))
        odds = odds + F.when(vote == 1, trust).when(vote == 0, -trust).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))
