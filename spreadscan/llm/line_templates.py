"""Boilerplate lines: a fixed-depth tree of line templates, as log parsers build it.

A line descends by its number of words and its first words to a leaf. Words with digits are
variable fields from the start. In a leaf, words that few documents have at their place become variable too.
Lines whose template recurs in many documents are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.staging import staged

FIELD = "<*>"


def parsed_lines(docs: DataFrame, depth: int) -> DataFrame:
    """(doc_id, line_no, line, leaf): non-blank lines with their variable fields masked, and their place in the tree.

    Lines without a word of letters beside their fields, such as rows of numbers, are content: they stay
    unmasked, each text in a leaf of its own, so only true repeats recur.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    odd = F.contains("raw", F.lit("  ")) | F.contains("raw", F.lit("\t")) | F.contains("raw", F.lit("\r"))
    line = F.trim(F.when(odd, F.regexp_replace("raw", r"\s+", " ")).otherwise(F.col("raw")))
    masked = F.when(F.col("raw").rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*[0-9]\S*", FIELD))
    lines = lines.select("doc_id", "line_no", line.alias("line"), masked.alias("masked")).where("line <> ''")
    content = F.col("masked").isNotNull() & ~F.col("masked").rlike(r"\p{L}")
    lines = lines.select("doc_id", "line_no", content.alias("content"), F.when(
        content, F.col("line")).otherwise(F.coalesce("masked", "line")).alias("line"))
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    opening = F.when(F.col("content"), F.col("line")).otherwise(F.substring_index("line", " ", depth))
    return lines.select("doc_id", "line_no", "line", F.xxhash64("content", words, opening).alias("leaf"))


def recurring_lines(docs: DataFrame, least_docs: int = 10, depth: int = 3, alike: float = 0.6) -> DataFrame:
    """(doc_id, line_no) of every line that, or a template of which, occurs in ``least_docs`` documents or more.

    A leaf may hold many templates and prose. A line's templates leave open the words behind its first
    ``depth`` that few of the leaf's documents have at that place: first the rarest, then also more frequent
    ones, in steps of a factor of two. A template counts if it keeps a word and ``alike`` of the places behind
    the first ``depth``, and if more documents follow it than have any of the words that it leaves open. So
    a name stays variable in a large corpus, where many documents share it.
    """
    lines = parsed_lines(docs, depth)
    keys = staged(lines.select("doc_id", "line_no", "leaf", F.xxhash64("line").alias("line_key")), "line-keys")
    leaves = (keys.select("leaf", "doc_id").distinct().groupBy("leaf").agg(F.count("*").alias("docs"))
              .where(F.col("docs") >= least_docs).select("leaf"))
    shared = staged(lines.join(leaves, "leaf", "left_semi").select("doc_id", "leaf", "line").distinct(), "shared-lines")
    words = F.split("line", " ")
    later = F.posexplode(F.slice(words, depth + 1, F.size(words))).alias("place", "word")
    # The documents that a template needs to leave a word open; words of fewer than least_docs documents are not listed.
    common = (shared.select("doc_id", "leaf", later).distinct().groupBy("leaf", "place", "word").agg(F.count("*").alias("docs"))
              .where(F.col("docs") >= least_docs)
              .withColumn("needs", (least_docs * F.pow(2.0, F.floor(F.log2(F.col("docs") / least_docs)) + 1)).cast("long")))
    places = (shared.select("leaf", "line").distinct().select("leaf", F.xxhash64("line").alias("line_key"), later)
              .join(common.drop("docs"), ["leaf", "place", "word"], "left")
              .groupBy("leaf", "line_key").agg(F.array_sort(F.collect_list(F.struct(
                  "place", "word", F.coalesce("needs", F.lit(least_docs)).alias("needs")))).alias("places")))
    kept = F.filter("places", lambda p: p["needs"] > F.col("least"))
    templates = (places.select("leaf", "line_key", "places", F.explode(F.array_distinct("places.needs")).alias("least"))
                 .where((F.size(kept) >= alike * F.size("places")) & F.exists(kept, lambda p: p["word"] != FIELD))
                 .select("line_key", "least", F.xxhash64("leaf", kept["place"], kept["word"]).alias("name")))
    itself = shared.select(F.xxhash64("line").alias("line_key")).distinct().select(
        "line_key", F.lit(least_docs).cast("long").alias("least"), F.col("line_key").alias("name"))
    named = staged(templates.unionByName(itself), "templates")
    often = (shared.select("doc_id", F.xxhash64("line").alias("line_key")).join(named, "line_key").select("name", "doc_id").distinct()
             .groupBy("name").agg(F.count("*").alias("docs")).where(F.col("docs") >= least_docs))
    gone = named.join(often, "name").where(F.col("docs") >= F.col("least")).select("line_key")
    return keys.join(gone, "line_key", "left_semi").select("doc_id", "line_no")


def drop_recurring(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row, without its recurring lines.

    Null texts stay null with no lines; blank lines never recur and stay. Rows that share a doc_id
    lose the lines that recur in any of them; rows without an id lose none.
    """
    dropped = recurring_lines(docs, least_docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("line_no").alias("_gone"))
    lines, gone = F.split("text", "\n"), F.coalesce("_gone", F.array().cast("array<int>"))
    left = F.filter(lines, lambda line, i: ~F.array_contains(gone, i))
    rows = docs.select("doc_id", "text").join(dropped, F.col("doc_id") == F.col("_id"), "left")
    return rows.select("doc_id", F.array_join(left, "\n").alias("text"),
                       F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"))
