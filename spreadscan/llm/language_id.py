"""Language identification with Bloom filters of character n-grams, one bit slice for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.samples import held_out
from spreadscan.llm.words import LOWER, NOT_LETTERS, pieces, text_bytes

SLOTS = 1 << 19
#: Letters as lower case, every other ASCII byte as a space.
LETTERS = np.where(NOT_LETTERS, 32, LOWER).astype(np.uint8)
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
UNKNOWN = "und"


@dataclass
class LanguageFilters:
    """``table[b, slot]`` holds the bits of languages 8b to 8b + 7 for one slot of the shared filter."""

    languages: list[str]
    table: np.ndarray

    @property
    def false_positives(self) -> np.ndarray:
        """The chance, by language, that an n-gram which was never added is found in both of its slots."""
        filled = np.concatenate([BITS[row].mean(0) for row in self.table]) if len(self.table) else np.empty(0)
        return filled[:len(self.languages)] ** 2


def four_grams(data: np.ndarray) -> np.ndarray:
    """Each four consecutive bytes as one number; those with two separators in a row are left out."""
    text = LETTERS[data]
    if len(text) < 4:
        return np.empty(0, np.uint32)
    grams = text[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        grams |= text[k:len(text) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    gap = (text[:-1] == 32) & (text[1:] == 32)
    return grams[~(gap[:-2] | gap[1:-1] | gap[2:])]


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    shift = np.uint32(32 - 19)
    return (grams * np.uint32(0x9E3779B1)) >> shift, (grams * np.uint32(0x85EBCA6B) + np.uint32(1)) >> shift


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each n-gram of a language and batch, with the number of documents that hold it."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        found: dict[str, list[np.ndarray]] = {}
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            found.setdefault(lang, []).append(np.unique(four_grams(data[offsets[i]:offsets[i + 1]])))
        for lang, parts in found.items():
            grams, docs = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(docs)],
                ["lang", "gram", "docs"])


def train(docs: DataFrame, per_language: int = 600, least_share: float = 0.03) -> LanguageFilters:
    """Filters from about ``per_language`` training documents of each language (chosen by id hash).

    An n-gram enters a language's filter if at least ``least_share`` of its documents hold it, so
    quotations and wrong labels do not. Rows without text or lang, and held-out ids, are not used.
    """
    rows = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row for each language
    languages = sorted(counts)
    table = np.zeros((-(-len(languages) // 8), SLOTS), np.uint8)
    if not languages:
        return LanguageFilters([], table)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
    used = {lang: max(1, min(per_language, counts[lang])) for lang in languages}
    least = F.create_map(*(F.lit(x) for lang in languages for x in (lang, least_share * used[lang])))
    grams = (sample.select("text", "lang").mapInArrow(_distinct_grams, "lang string, gram long, docs long")
             .groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
             .where(F.col("docs") >= F.element_at(least, F.col("lang"))))
    # A language has fewer frequent n-grams than 1 / least_share times a document's n-grams, whatever the corpus.
    found = grams.select("lang", "gram").toPandas()
    for i, lang in enumerate(languages):
        for slot in slots(found["gram"][found["lang"] == lang].to_numpy(np.uint32)):
            np.bitwise_or.at(table[i // 8], slot, np.uint8(1 << i % 8))
    return LanguageFilters(languages, table)


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its whole text.

    Each language's count of known n-grams is corrected by the filter's false positives; the
    highest count wins, ties going to the first language code. ``score`` is the winner's share of
    all corrected counts. Texts that are null or have no letter are "und" with score 0, as is
    every text when no language was learned. Texts too short for an n-gram get score 0 and the
    first language.
    """
    languages, table, wrong = filters.languages, filters.table, filters.false_positives

    def counts(data: np.ndarray) -> np.ndarray:
        total, n = np.zeros(len(table) * 8), 0
        for at in range(0, len(data), 1 << 20):
            grams = four_grams(data[at:at + (1 << 20) + 3])
            n += len(grams)
            first, second = slots(grams)
            for b, row in enumerate(table):
                total[8 * b:8 * b + 8] += np.bincount(row[first] & row[second], minlength=256) @ BITS
        return np.maximum(0, (total[:len(languages)] - n * wrong) / (1 - wrong))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found, scores = [], []
            for lo, hi in pieces(offsets):
                for i in range(lo, hi):
                    text = data[offsets[i]:offsets[i + 1]]
                    if not languages or not _has_letter(text):
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    known = counts(text)
                    best = int(known.argmax())
                    found.append(languages[best])
                    scores.append(float(known[best] / known.sum()) if known[best] else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def _has_letter(text: np.ndarray) -> bool:
    head = text[:4096]
    if (~NOT_LETTERS[head] & (head < 128)).any() or (~NOT_LETTERS[text] & (text < 128)).any():
        return True
    return any(c.isalpha() for c in text.tobytes().decode("utf-8", "replace"))
