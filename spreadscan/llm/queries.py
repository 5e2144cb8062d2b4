"""Corpus preparation jobs over a folder of tables: ``job(spark, data_dir)`` returns the result for every document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadscan.llm import (decontamination, hard_negatives, kdtree_search, language_id, line_templates, mixing,
                            passages, quality, quality_rules, simhash, token_files, toxicity, whitening)
from spreadscan.llm.samples import held_out
from spreadscan.llm.staging import staged
from spreadscan.llm.vectors import scaled
from spreadscan.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), length=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of their word shingles found there."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products with all other vectors, for every vector whose id is divisible by 50."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("vector"))
    return kdtree_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of 150% of the corpus with source weights 3, 1, 2 in turn."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(docs, source_weights(docs), epochs=1.5, max_epochs=2.0)
    return plan.select("doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row for each source
    return docs.groupBy("source").agg(F.count("*").alias("n")).select(
        "source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (rank - 1) % 3 + 1).alias("weight"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = _table(spark, data_dir, "documents")
    return language_id.predict(docs, language_id.train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and return each document's place and checksum."""
    return token_digest(_table(spark, data_dir, "documents"))


def token_digest(docs: DataFrame) -> DataFrame:
    """The same for any documents. The tokenizer lies in the folder named by TOKENIZER_DIR."""
    path = work_dir(docs.sparkSession, "token-corpus")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        token_files.write_corpus(docs, path, f.read(), end_id=2)
    return token_files.read_corpus(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in ten documents or more."""
    return line_templates.drop_recurring(_table(spark, data_dir, "documents"), least_docs=10)


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier document has, as a digest."""
    left = passages.remove_repeated(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being of good quality."""
    docs = _table(spark, data_dir, "documents")
    return _decided(quality.score(docs, quality.train(docs, _table(spark, data_dir, "labels"))), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = _table(spark, data_dir, "documents")
    return _decided(toxicity.score(docs, toxicity.train(docs, _table(spark, data_dir, "labels"))), 0.7)


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in up to 32 whitened principal components, one row for each component."""
    x = F.transform(scaled(F.col("embedding"), 64), lambda v: v + 1_000_000)
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", x.alias("vector"))
    model = whitening.fit(vectors, components=32)
    rows = staged(whitening.whiten(vectors, model), "whitened")
    error = whitening.identity_error(rows, model)
    explained = [] if model is None else [float(v / model.total_variance) for v in model.variances]
    shares = F.lit(explained).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What simple quality rules count in every document, and whether the document is kept.

    Documents of fewer than 50 words, or with more than half of them in repeated three-word windows, always go.
    """
    counts = staged(quality_rules.text_counts(_table(spark, data_dir, "documents")), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = quality_rules.probability(quality_rules.fit(counts))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"), good.alias("probability"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100. One label in seven is first changed to the next,
    so that some positives lie far from their anchor."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
        scaled(F.col("embedding")).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
