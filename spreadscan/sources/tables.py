"""Keyed result tables: plain append, keyed merge, and filtered reads.

A :class:`TableTarget` names either a JDBC table (``url``, ``table``,
``properties``) or a Parquet folder (``path``). Both backends offer the same three
operations:

* :func:`append` adds rows as they are; a second append doubles them.
* :func:`merge` upserts on a key: rows are reduced to one per key first, so
  overlapping and repeated loads add nothing. On JDBC the rows go to a staging
  table and one ``MERGE`` statement applies them in the database. On Parquet the
  merged content of the touched partitions is written to a staging folder in the
  shared checkpoint area and then replaces just those partitions (dynamic
  partition overwrite); without partition columns the whole table is replaced. With
  ``buckets``, keys are also dealt to that many folders by hash, and a merge reads and rewrites
  only those that its keys fall into. A journal beside the table names the staged copy, so the
  next merge finishes an interrupted one.
* :func:`read` returns the current rows, with filters pushed to the database or
  the Parquet scan.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from spreadscan.operators.eod import latest_version
from spreadscan.session import work_dir


@dataclass
class TableTarget:
    """Where a table lives: a JDBC table, or a Parquet folder, optionally partitioned and with hash buckets
    of its merge key. A table keeps its number of buckets for good."""

    url: str | None = None
    table: str | None = None
    properties: dict = field(default_factory=dict)
    path: str | None = None
    partition_by: list[str] = field(default_factory=list)
    column_types: str | None = None
    buckets: int = 0

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    @property
    def bucket_column(self) -> str:
        """The folder level of the buckets. Its name holds their number, so that a merge notices another one."""
        return f"bucket_of_{self.buckets}"

    @property
    def folders(self) -> list[str]:
        """The columns that name a row's folder."""
        return [*self.partition_by, self.bucket_column] if self.buckets else self.partition_by


def _jdbc_props(t: TableTarget) -> dict:
    return {k: str(v) for k, v in t.properties.items()}


def read(spark: SparkSession, target: TableTarget, schema: StructType | None = None,
         predicates: list[str] | None = None, partition_column: str | None = None,
         bounds: tuple | None = None, num_partitions: int | None = None) -> DataFrame:
    """Current rows of the table.

    On JDBC the read runs as parallel queries: one per entry of ``predicates``, or
    ``num_partitions`` ranges of a numeric or date ``partition_column`` between ``bounds``.
    Filters applied to the returned frame reach the database.
    """
    if target.is_jdbc:
        props = _jdbc_props(target)
        if predicates:
            return spark.read.jdbc(target.url, target.table, predicates=predicates, properties=props)
        if partition_column:
            return spark.read.jdbc(target.url, target.table, column=partition_column, lowerBound=bounds[0],
                                   upperBound=bounds[1], numPartitions=num_partitions, properties=props)
        return spark.read.jdbc(target.url, target.table, properties=props)
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    try:
        return r.parquet(target.path).drop(target.bucket_column)
    except AnalysisException:
        # A table that has never been written reads as empty.
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def append(df: DataFrame, target: TableTarget) -> int:
    """Append rows; returns the number written, counted during the write itself."""
    from pyspark.sql import Observation

    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    if target.is_jdbc:
        w = observed.write.mode("append")
        if target.column_types:
            w = w.option("createTableColumnTypes", target.column_types)
        w.jdbc(target.url, target.table, properties=_jdbc_props(target))
    else:
        if target.partition_by:
            observed = observed.hint("rebalance", *target.partition_by)
        w = observed.write.mode("append")
        if target.partition_by:
            w = w.partitionBy(*target.partition_by)
        w.parquet(target.path)
    return int(obs.get.get("n", 0))


def _not_older(order: list[str]) -> str:
    """SQL that tells whether ``s`` wins over ``t`` or ties: the first column that differs decides, nulls lowest."""
    test = "1 = 1"
    for o in reversed(order):
        c, sign = o.removeprefix("-"), "<" if o.startswith("-") else ">"
        greater = f"s.{c} {sign} t.{c} OR (t.{c} IS NULL AND s.{c} IS NOT NULL)"
        test = f"({greater} OR ((s.{c} = t.{c} OR (s.{c} IS NULL AND t.{c} IS NULL)) AND {test}))"
    return test


def _merge_sql(table: str, stage: str, columns: list[str], key: list[str], order: list[str]) -> str:
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in key)
    newer = f" AND {_not_older(order)}" if order else ""
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {stage} s ON {on} "
        f"WHEN MATCHED{newer} THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def _execute_jdbc(spark: SparkSession, target: TableTarget, statements: list[str]) -> None:
    """Run statements in one transaction on a connection opened by the Spark driver JVM."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in _jdbc_props(target).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        conn.commit()
    finally:
        conn.close()


def merge(df: DataFrame, target: TableTarget, key: list[str], order: list[str]) -> DataFrame:
    """Upsert ``df`` on ``key``: per key the row greatest by ``order`` wins, against both the
    incoming rows and the stored ones. An incoming row also replaces a stored one that it ties with, so
    without an order it always does. Returns the table's current rows."""
    spark = df.sparkSession
    rows = latest_version(df, key=key, order=order)
    if target.is_jdbc:
        stage = f"{target.table}_stage_{uuid.uuid4().hex[:8]}"
        # No rows are appended to the table itself, but a first load creates it that way.
        for part, name, mode in ((rows, stage, "overwrite"), (rows.limit(0), target.table, "append")):
            w = part.write.mode(mode)
            if target.column_types:
                w = w.option("createTableColumnTypes", target.column_types)
            w.jdbc(target.url, name, properties=_jdbc_props(target))
        _execute_jdbc(spark, target, [_merge_sql(target.table, stage, rows.columns, key, order),
                                      f"DROP TABLE {stage}"])
        return read(spark, target)

    finish_replacing(spark, target.path, target.folders)
    if target.buckets:
        rows = rows.withColumn(target.bucket_column, F.pmod(F.xxhash64(*key), F.lit(target.buckets)).cast("int"))
    try:
        current = spark.read.schema(rows.schema).parquet(target.path)
    except AnalysisException:
        current = None
    if current is None:
        # First load: nothing stored yet, so the reduced rows are the table.
        first = rows.hint("rebalance", *target.folders) if target.folders else rows
        w = first.write.mode("errorifexists")
        if target.folders:
            w = w.partitionBy(*target.folders)
        w.parquet(target.path)
        return read(spark, target, schema=rows.schema)
    if target.buckets:
        stored = spark.read.schema(df.schema).parquet(target.path)  # adds the folder levels that it finds
        if target.bucket_column not in stored.columns and not stored.isEmpty():
            raise ValueError(f"{target.path} wasn't written with {target.buckets} buckets")
        # At most one number for each bucket; as plain values they keep the other folders out of the scan.
        buckets = [r[0] for r in rows.select(target.bucket_column).distinct().collect()]
        current = current.where(F.col(target.bucket_column).isin(buckets))
    if target.partition_by:
        # Parquet stores an empty partition value as null.
        parts = [F.when(F.col(p).cast("string") != "", F.col(p)).alias(f"_{p}") for p in target.partition_by]
        touched = rows.select(*parts).distinct()
        same = reduce(and_, [current[p].eqNullSafe(touched[f"_{p}"]) for p in target.partition_by])
        current = current.join(touched, same, "left_semi")
    both = current.select(*rows.columns, F.lit(0).alias("_incoming")).unionByName(rows.withColumn("_incoming", F.lit(1)))
    merged = latest_version(both, key=key, order=[*order, "_incoming"]).drop("_incoming")
    replace(merged, target.path, target.folders)
    return read(spark, target, schema=rows.schema)


def write_part(df: DataFrame, target: TableTarget, part: int) -> None:
    """Store ``df`` as part number ``part`` of a table that is filled this way only; a repeated part replaces itself.

    The number is stored in the column ``part``: a folder level on Parquet, a plain column on JDBC.
    """
    if target.is_jdbc:
        rows = df.withColumn("part", F.lit(part))
        append(rows.limit(0), target)  # creates a missing table
        _execute_jdbc(df.sparkSession, target, [f"DELETE FROM {target.table} WHERE part = {part}"])
        append(rows, target)
    else:
        df.write.mode("overwrite").parquet(f"{target.path}/part={part}")


def replace(rows: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Put ``rows``, which may be read from the Parquet folder ``path``, in place of the partitions that they fall into.

    The rows are staged first. If the job ends while it overwrites partitions, stored rows may be missing until
    :func:`finish_replacing` writes the staged copy again.
    """
    spark = rows.sparkSession
    staging = work_dir(spark, "replacement")
    rows.write.parquet(staging)
    plan = staging, sort_by or [], rows.schema.json()
    _note(spark, path, *plan, done=False)
    _overwrite(spark, path, partition_by, *plan)
    _note(spark, path, *plan, done=True)


JOURNAL = "staging string, sort_by array<string>, row_schema string, done boolean"


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}_replacements"


def _note(spark: SparkSession, path: str, *plan, done: bool) -> None:
    spark.createDataFrame([(*plan, done)], JOURNAL).coalesce(1).write.mode("append").json(_journal(path))


def _overwrite(spark: SparkSession, path: str, partition_by: list[str], staging: str, sort_by: list[str], schema: str) -> None:
    staged = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(staging)
    if partition_by:
        # Few files per partition folder; adaptive execution splits a skewed partition.
        staged = staged.hint("rebalance", *partition_by)
    if sort_by:
        staged = staged.sortWithinPartitions(*partition_by, *sort_by)
    w = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def finish_replacing(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Write the staged copy of an interrupted :func:`replace` again. Only one job may change a table at a time."""
    try:
        journal = spark.read.schema(JOURNAL).json(_journal(path))
    except AnalysisException:  # nothing was ever replaced
        return
    plans = journal.groupBy("staging").agg(F.first("sort_by"), F.first("row_schema"), F.max("done").alias("done"))
    for *plan, _ in plans.where("NOT done").collect():
        _overwrite(spark, path, partition_by, *plan)
        _note(spark, path, *plan, done=True)
