"""Loading API pages into the lake and the bar table.

Each loader archives the raw pages first and parses the archived copy, once, so a bad
parse can be redone from the archive. A load reads only its own pages. Bars are keyed on (date, symbol, exchange);
the bar from the latest fetch wins, ties to the higher response id, then the
lower array position. Writes are keyed merges, so reruns and overlapping pages
leave the stored rows unchanged.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscan.functions.columns import utc_day
from spreadscan.operators import pages as P
from spreadscan.plans.api_pages import flatten_eod, flatten_index, flatten_intraday
from spreadscan.schemas import EOD_FIELDS, INDEX_FIELDS, INTRADAY_FIELDS
from spreadscan.session import work_dir
from spreadscan.sources import archive, tables
from spreadscan.sources.inputs import read_table

BAR_KEY = ["date", "symbol", "exchange"]
FETCH_ORDER = ["fetched_at", "response_id", "neg_position"]
LAKE_PARTITIONS = ["exchange", "trade_date"]


def _archived(spark, pages: DataFrame, root: str) -> DataFrame:
    """Archive the pages of this load in a folder of their own, and return them with their bodies parsed, as stored."""
    path = f"{root}/raw/load=l{uuid.uuid4().hex}"
    archive.write_archive(pages, path)
    checked = work_dir(spark, "checked-pages")
    P.page_checks(archive.read_archive(spark, path)).drop("body").write.parquet(checked)
    return spark.read.parquet(checked)


def _prepare(rows: DataFrame, fields: list[str], extra: list[str]) -> DataFrame:
    return rows.select(*fields, "ts", utc_day("ts").alias("trade_date"), *extra,
                       "fetched_at", "response_id", (-F.col("position")).alias("neg_position"))


def load_market_data(pages: DataFrame, lake_root: str) -> dict:
    """Archive pages, then flatten EOD, intraday and index bars into keyed lake tables.

    Returns the stored frames and rejects: keys 'eod', 'intraday', 'index',
    'rejects' (response_id, position, reason, dataset) and 'flagged' (pages whose
    count differs from their data array).
    """
    spark = pages.sparkSession
    raw = _archived(spark, pages, lake_root)
    eod, eod_bad = flatten_eod(raw)
    intra, intra_bad = flatten_intraday(raw)
    idx, idx_bad = flatten_index(raw)
    out = {}
    for name, rows, fields, extra in (
        ("eod", eod, EOD_FIELDS, []),
        ("intraday", intra, INTRADAY_FIELDS, ["interval"]),
        ("index", idx, INDEX_FIELDS, []),
    ):
        target = tables.TableTarget(path=f"{lake_root}/{name}", partition_by=LAKE_PARTITIONS)
        out[name] = tables.merge(_prepare(rows, fields, extra), target, key=BAR_KEY, order=FETCH_ORDER)
    rejects = (eod_bad.withColumn("dataset", F.lit("eod"))
               .unionByName(intra_bad.withColumn("dataset", F.lit("intraday")))
               .unionByName(idx_bad.withColumn("dataset", F.lit("index"))))
    flagged = P.page_checks(raw).where(F.col("reason").isNull() & F.col("count_mismatch")).select(
        "response_id", "dataset", "n_data")
    out["rejects"] = _store_side_table(rejects, f"{lake_root}/rejects")
    out["flagged"] = _store_side_table(flagged, f"{lake_root}/flagged_pages")
    return out


def _store_side_table(df: DataFrame, path: str) -> DataFrame:
    """Append the rows of a side result (rejects, flagged pages) that aren't stored yet, with the load time; return all."""
    try:
        stored = df.sparkSession.read.parquet(path).select([F.col(c).alias(f"_{c}") for c in df.columns])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in df.columns])
        df = df.join(stored, same, "left_anti")
    except AnalysisException:  # the first load
        pass
    df.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def market_data_loader(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stored EOD bars after loading every stored API page into the lake."""
    lake_root = lake_root or work_dir(spark, "lake")
    out = load_market_data(read_table(spark, data_dir, "api_responses"), lake_root)
    return out["eod"].select(*EOD_FIELDS, "trade_date", "response_id")


def intraday_lake_load(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stored intraday bars after loading the intraday pages into the lake."""
    lake_root = lake_root or work_dir(spark, "lake")
    pages = read_table(spark, data_dir, "api_responses").where(F.col("dataset") == "intraday")
    raw = _archived(spark, pages, lake_root)
    rows, rejects = flatten_intraday(raw)
    _store_side_table(rejects, f"{lake_root}/rejects")
    target = tables.TableTarget(path=f"{lake_root}/intraday", partition_by=LAKE_PARTITIONS)
    stored = tables.merge(_prepare(rows, INTRADAY_FIELDS, ["interval"]), target, key=BAR_KEY, order=FETCH_ORDER)
    return stored.select(*INTRADAY_FIELDS, "ts", "trade_date", "interval")


def eod_from_requests(load_requests: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """EOD bars of the pages answering 'eod' load requests, inside each page's date range.

    Returns (bars with request_id, fetched_at, response_id, position; rejects).
    """
    eod_req = load_requests.where(F.col("dataset") == "eod").select("request_id")
    mine = pages.join(eod_req, "request_id", "left_semi")
    rows, rejects = flatten_eod(mine)
    day = utc_day("ts")
    inside = day.between(F.try_to_date("page_from", "yyyy-MM-dd"), F.try_to_date("page_to", "yyyy-MM-dd"))
    with_range = rows.join(
        mine.select("response_id", F.col("date_from").alias("page_from"), F.col("date_to").alias("page_to")),
        "response_id",
    )
    kept = with_range.where(F.coalesce(inside, F.lit(False)))
    out_of_range = with_range.where(~F.coalesce(inside, F.lit(False))).select(
        "response_id", "position", F.lit("outside_page_range").alias("reason"))
    return kept, rejects.unionByName(out_of_range)


def api_to_db_loader(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """EOD bars of configured requests merged into the bar table on (date, symbol, exchange)."""
    bars, rejects = eod_from_requests(read_table(spark, data_dir, "load_requests"),
                                      read_table(spark, data_dir, "api_responses"))
    rows = bars.select(*EOD_FIELDS, "request_id", "fetched_at", "response_id",
                       (-F.col("position")).alias("neg_position"))
    target = target or tables.TableTarget(path=work_dir(spark, "eod-table"))
    if target.path:
        _store_side_table(rejects, f"{target.path}_rejects")
    else:
        tables.append(rejects.withColumn("loaded_at", F.current_timestamp()),
                      tables.TableTarget(url=target.url, table=f"{target.table}_rejects",
                                         properties=target.properties))
    merged = tables.merge(rows, target, key=BAR_KEY, order=FETCH_ORDER)
    return merged.select(*EOD_FIELDS, "request_id")


def raw_json_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every stored page with a body, archived and read back."""
    path = path or f"{work_dir(spark, 'archive')}/raw"
    archive.write_archive(read_table(spark, data_dir, "api_responses"), path)
    return archive.read_archive(spark, path).select("response_id", "dataset", "fetched_at", "http_status", "body")


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored EOD bars against the bars the API pages deliver, per (date, symbol, exchange).

    Both sides are reduced to one bar per key (stored: latest load; pages: latest fetch),
    then fully joined: status 'only_stored', 'only_api', 'changed' (a price or the volume
    differs) or 'same'.
    """
    from spreadscan.operators.eod import latest_version

    stored = latest_version(read_table(spark, data_dir, "eod_bars").where(
        F.col("date").isNotNull() & F.col("symbol").isNotNull() & F.col("exchange").isNotNull()))
    api_rows, _ = flatten_eod(read_table(spark, data_dir, "api_responses"))
    api = latest_version(api_rows.select(*EOD_FIELDS, "fetched_at", "response_id",
                                         (-F.col("position")).alias("neg_position")),
                         key=BAR_KEY, order=FETCH_ORDER)
    vals = ["open", "high", "low", "close", "volume"]
    s = stored.select(*BAR_KEY, *[F.col(v).alias(f"s_{v}") for v in vals], F.lit(True).alias("in_s"))
    a = api.select(*BAR_KEY, *[F.col(v).alias(f"a_{v}") for v in vals], F.lit(True).alias("in_a"))
    j = s.join(a, BAR_KEY, "full")
    same = F.lit(True)
    for v in vals:
        same = same & F.col(f"s_{v}").eqNullSafe(F.col(f"a_{v}"))
    status = (F.when(F.col("in_a").isNull(), F.lit("only_stored"))
              .when(F.col("in_s").isNull(), F.lit("only_api"))
              .when(~same, F.lit("changed")).otherwise(F.lit("same")))
    return j.select(*BAR_KEY, status.alias("status"), F.col("s_close").alias("stored_close"),
                    F.col("a_close").alias("api_close"))
