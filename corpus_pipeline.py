"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, in the columns
of ``documents``; the last one returns each document's place in the token files.
"""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.llm import decontamination, mixing, queries, simhash, toxicity
from spreadscan.llm.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the classifier rejects, with thresholds calibrated by language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    net = toxicity.train(docs, labels, part=toxicity.LEARNED)
    net.thresholds = toxicity.calibrate(docs, labels, net)
    return toxicity.remove_toxic(docs, net)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_each(docs, length=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs, queries.source_weights(docs), epochs=1.5, max_epochs=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place and checksum, read back from them."""
    return queries.token_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
