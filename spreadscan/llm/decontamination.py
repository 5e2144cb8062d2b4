"""Benchmark decontamination: which test items lie inside which training documents.

An item is contained in a document if at least ``containment`` of its distinct word shingles
occur there. Documents are far longer than items, so plain MinHash similarity says nothing;
each item is instead represented by its smallest shingle hashes, as many as its size demands:
of an item with n shingles, a containing document lacks n - ceil(containment * n) at most, so
it holds at least one of any n - ceil(containment * n) + 1 shingles. The search for these few
hashes therefore finds every containing document, and all shingles of the candidates are then
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5


def normal_words(text: Column) -> Column:
    """Lower-case words without the punctuation around and inside them; null and blank texts have none."""
    cleaned = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return F.filter(F.split(F.trim(cleaned), " "), lambda w: w != "")


def shingle_hashes(text: Column, length: int = SHINGLE) -> Column:
    """Hashes of all runs of ``length`` words; a shorter text is one shingle as a whole, an empty one has none."""
    def of(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                           lambda i: F.xxhash64(*(F.element_at(words, i + k) for k in range(length))))
        return (F.when(F.size(words) >= length, runs).when(F.size(words) > 0, F.array(F.xxhash64(F.lit(length), words)))
                .otherwise(F.array().cast("array<bigint>")))

    # As an argument of a function, the list of words is made once, not once for each shingle.
    return F.element_at(F.transform(F.array(normal_words(text)), of), 1)


def item_shingles(items: DataFrame, length: int = SHINGLE) -> DataFrame:
    """(item_id, shingle, n, place): distinct shingles of each item, their number, and their order by hash."""
    rows = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), length))).alias("all"))
    rows = rows.groupBy("item_id", "all").agg(F.size("all").alias("n"))  # repeated items count once
    return rows.select("item_id", "n", F.posexplode("all").alias("place", "shingle"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, length: int = SHINGLE) -> DataFrame:
    """(doc_id, item_id, shared, n, containment) for every item inside a document.

    Null, empty and blank texts contain nothing and are contained in nothing. An item of fewer
    than ``length`` words matches only documents that consist of the same words. Rows that repeat
    a doc_id count as one document; rows that repeat an item_id with another text are judged apart.
    Items are joined by Spark's own size rule, so a large benchmark is shuffled, not broadcast.
    """
    shingles = item_shingles(items, length)
    missing = F.col("n") - F.ceil(F.col("n") * F.lit(containment) - 1e-9)
    sketch = shingles.where(F.col("place") <= missing).select("shingle").distinct()
    spread = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"), length)).alias("shingle"))
    candidates = spread.join(sketch, "shingle").select("doc_id").distinct()
    near = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    found = (near.select("doc_id", F.explode(F.array_distinct(shingle_hashes(F.col("text"), length))).alias("shingle"))
             .join(shingles.select("shingle", "item_id", "n"), "shingle")
             .groupBy("doc_id", "item_id", "n").agg(F.count_distinct("shingle").alias("shared")))
    share = F.col("shared") / F.col("n")
    return found.where(share >= F.lit(containment) - 1e-9).select(
        "doc_id", "item_id", "shared", "n", share.alias("containment"))


def decontaminate(docs: DataFrame, items: DataFrame, containment: float = 0.8, length: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns. Rows with a null id are kept."""
    found = contained_items(docs, items, containment, length).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
