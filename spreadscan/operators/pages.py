"""Raw market-data API pages: validation, flattening into typed rows, and page plans.

A page is one row of ``api_responses``: request coordinates, ``http_status`` and the
raw ``body``, a JSON envelope ``{"pagination": {...}, "data": [records]}`` that may be
pretty-printed over many lines. Parsing stays in Spark's JSON reader; each page is
one row, so there is no per-record Python.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadscan.functions.columns import bar_time
from spreadscan.schemas import DATASET_RECORDS, PAGINATION_SCHEMA

MAX_PAGES = 9999


# What a page is read as: the body wrapped in [ ], so a body that is exactly one JSON
# object gives one element; data elements stay raw JSON text, parsed later by kind.
PAGE_PROBE = T.ArrayType(T.StructType([
    T.StructField("pagination", PAGINATION_SCHEMA),
    T.StructField("data", T.ArrayType(T.StringType())),
]))


def page_checks(pages: DataFrame) -> DataFrame:
    """Add ``reason`` (why the page cannot be used, null if usable), ``n_data``,
    ``count_mismatch`` (pagination.count differs from the data array's length), and the
    parsed ``pagination`` and raw ``data`` elements of object bodies.

    The body is parsed once, inside a one-row generator. Only bodies that do not read as
    an array of objects get a second, schema-less look, to tell a single non-object
    value ('no_envelope') from text that is not one JSON value ('invalid_json').
    Pages that went through here before, for instance stored ones, come back as they are.
    """
    if "data_raw" in pages.columns:
        return pages
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    probed = pages.select("*", F.inline(F.array(F.struct(F.from_json(wrapped, PAGE_PROBE).alias("_p")))))
    p = F.col("_p")
    single = F.when(p.isNull(), F.coalesce(F.json_array_length(wrapped) == 1, F.lit(False))).otherwise(
        F.size(p) == 1)
    obj = F.coalesce((F.size(p) == 1) & p[0].isNotNull(), F.lit(False))
    data = F.when(obj, p[0]["data"])
    n_data = F.when(data.isNotNull(), F.size(data))
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~single, F.lit("invalid_json"))
        .when(~obj | data.isNull(), F.lit("no_envelope"))
    )
    pagination = F.when(obj, p[0]["pagination"])
    mismatch = F.coalesce(pagination["count"] != n_data, F.lit(False))
    return probed.select(
        *pages.columns, reason.alias("reason"), n_data.alias("n_data"), mismatch.alias("count_mismatch"),
        single.alias("is_json"), pagination.alias("pagination"), data.alias("data_raw"),
    )


def response_rejects(pages: DataFrame) -> DataFrame:
    """One row per page that is rejected, or usable but flagged 'count_mismatch'."""
    c = page_checks(pages)
    reason = F.coalesce(F.col("reason"), F.when(F.col("count_mismatch"), F.lit("count_mismatch")))
    return c.select("response_id", "dataset", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def usable_pages(pages: DataFrame, dataset: str | None = None) -> DataFrame:
    """Pages with status 200 whose body is a JSON object with a data array."""
    if dataset is not None:
        pages = pages.where(F.col("dataset") == dataset)
    return page_checks(pages).where(F.col("reason").isNull())


def page_rejects(pages: DataFrame, dataset: str) -> DataFrame:
    """Pages of ``dataset`` that cannot be used, with a reason."""
    c = page_checks(pages.where(F.col("dataset") == dataset))
    return c.where(F.col("reason").isNotNull()).select("response_id", "reason")


def explode_records(pages: DataFrame, dataset: str) -> DataFrame:
    """One row per data element of the usable pages: ``rec`` (typed struct), ``position``
    (0-based index in its array) and the page columns. Each element is parsed once, inside
    the generator; an element that is not an object gives a null ``rec``."""
    schema = DATASET_RECORDS[dataset]
    parsed = usable_pages(pages, dataset).drop("reason")
    recs = F.transform(F.col("data_raw"), lambda x: F.from_json(x, schema))
    return parsed.select(
        "*", F.posexplode(recs).alias("position", "rec")
    ).drop("data_raw", "pagination").withColumn("position", F.col("position").cast("int"))


def split_records(records: DataFrame, required: list[str], time_field: str | None = "date"):
    """Split exploded records into (kept, rejected) by required fields and a parsable time.

    Kept rows gain ``ts``; rejected rows carry response_id, position and a reason
    naming the first missing field or 'bad_date'.
    """
    reason = None
    for f in required:
        cond = F.col(f"rec.{f}").isNull()
        reason = F.when(cond, F.lit(f"missing_{f}")) if reason is None else reason.when(cond, F.lit(f"missing_{f}"))
    ts = bar_time(F.col(f"rec.{time_field}")) if time_field else F.lit(None).cast("timestamp")
    if time_field:
        bad_ts = ts.isNull()
        reason = F.when(bad_ts, F.lit("bad_date")) if reason is None else reason.when(bad_ts, F.lit("bad_date"))
    if reason is None:
        reason = F.lit(None).cast("string")
    r = records.select("*", ts.alias("ts"), reason.alias("reason"))
    kept = r.where(F.col("reason").isNull()).drop("reason")
    bad = r.where(F.col("reason").isNotNull()).select("response_id", "position", "reason")
    return kept, bad


def flatten(pages: DataFrame, dataset: str, required: list[str], time_field: str | None = "date"):
    """Typed rows of one dataset kind and their rejects (page-level and element-level).

    Returns (rows, rejects); rows hold ``rec.*``, ``ts``, ``response_id``, ``position``
    and the page columns, rejects hold response_id, position (null for a page) and reason.
    """
    kept, bad_rec = split_records(explode_records(pages, dataset), required, time_field)
    bad_page = page_rejects(pages, dataset).select(
        "response_id", F.lit(None).cast("int").alias("position"), "reason"
    )
    return kept, bad_page.unionByName(bad_rec)


def first_pages(checked: DataFrame) -> DataFrame:
    """First pages (offset 0, status 200, an object body) that report their total and page size."""
    return checked.where(
        (F.col("page_offset") == 0) & (F.col("http_status") == 200)
        & F.col("pagination.total").isNotNull() & F.col("pagination.limit").isNotNull()
    ).withColumn("pag", F.col("pagination"))


def page_plan(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every page offset each result needs, 0, L, 2L, ... below its total, and whether a
    usable copy of that page was fetched. More than ``max_pages`` pages is an error."""
    probed = page_checks(pages)
    fp = first_pages(probed).where(F.col("pag.total") > 0)
    total, limit = F.col("pag.total"), F.col("pag.limit")
    n_pages = F.ceil(total / limit)
    checked = fp.select(
        "response_id", "request_id", "dataset", "exchange", "symbol",
        limit.alias("page_limit"),
        F.when(limit <= 0, F.raise_error(F.lit("page size must be positive")))
        .when(n_pages > max_pages, F.raise_error(F.concat(F.lit("result needs more than "),
                                                          F.lit(str(max_pages)), F.lit(" pages"))))
        .otherwise(total).alias("total"),
    )
    plan = checked.select(
        "response_id", "request_id", "dataset", "exchange", "symbol", "page_limit",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.col("page_limit"))).alias("page_offset"),
    )
    got = (
        probed.where((F.col("http_status") == 200) & F.col("is_json"))
        .select(
            F.col("request_id").alias("g_request_id"), F.col("dataset").alias("g_dataset"),
            F.col("exchange").alias("g_exchange"), F.col("symbol").alias("g_symbol"),
            F.col("page_offset").alias("g_offset"),
        )
        .distinct()
        .withColumn("fetched", F.lit(True))
    )
    cond = (
        plan["request_id"].eqNullSafe(got["g_request_id"])
        & plan["dataset"].eqNullSafe(got["g_dataset"])
        & plan["exchange"].eqNullSafe(got["g_exchange"])
        & plan["symbol"].eqNullSafe(got["g_symbol"])
        & (plan["page_offset"] == got["g_offset"])
    )
    return plan.join(got, cond, "left").select(
        "response_id", "request_id", "dataset", "exchange", "symbol", "page_offset", "page_limit",
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages a result needs that were never fetched successfully: the next fetch round."""
    return (
        page_plan(pages)
        .where(~F.col("fetched"))
        .select("request_id", "dataset", "exchange", "symbol", "page_offset", "page_limit")
        .distinct()
    )

