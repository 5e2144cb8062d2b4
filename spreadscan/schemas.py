"""Record layouts shared by every job.

Field order follows the market-data API: an end-of-day bar has fifteen fields,
an intraday bar nine, an index bar thirteen.
"""

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()

# End-of-day bar, in API order.
EOD_FIELDS = [
    "open", "high", "low", "close", "volume",
    "adj_high", "adj_low", "adj_close", "adj_open", "adj_volume",
    "split_factor", "dividend", "symbol", "exchange", "date",
]
EOD_TEXT_FIELDS = {"symbol", "exchange", "date"}
# Fields an end-of-day bar must carry; the adj_* fields are optional.
EOD_REQUIRED = [
    "open", "high", "low", "close", "volume", "split_factor", "dividend",
    "symbol", "exchange", "date",
]
EOD_SCHEMA = T.StructType(
    [T.StructField(f, S if f in EOD_TEXT_FIELDS else D) for f in EOD_FIELDS]
)

# Intraday bar: date, symbol and exchange are required, prices may be null.
INTRADAY_FIELDS = ["date", "symbol", "exchange", "open", "high", "low", "close", "last", "volume"]
INTRADAY_SCHEMA = T.StructType(
    [T.StructField(f, S if f in ("date", "symbol", "exchange") else D) for f in INTRADAY_FIELDS]
)
INTRADAY_PRICE_FIELDS = ["open", "high", "low", "close", "last", "volume"]

# Market index bar: every field is required.
INDEX_FIELDS = [
    "date", "symbol", "exchange", "open", "high", "low", "close", "volume",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
]
INDEX_SCHEMA = T.StructType(
    [T.StructField(f, S if f in ("date", "symbol", "exchange") else D) for f in INDEX_FIELDS]
)

TIMEZONE_SCHEMA = T.StructType([T.StructField(f, S) for f in ("timezone", "abbr", "abbr_dst")])
CURRENCY_SCHEMA = T.StructType([T.StructField(f, S) for f in ("code", "symbol", "name")])
EXCHANGE_BASE_FIELDS = ["name", "acronym", "mic", "country", "country_code", "city", "website"]
EXCHANGE_SCHEMA = T.StructType(
    [T.StructField(f, S) for f in EXCHANGE_BASE_FIELDS]
    + [T.StructField("timezone", TIMEZONE_SCHEMA), T.StructField("currency", CURRENCY_SCHEMA)]
)
TICKER_EXCHANGE_SCHEMA = T.StructType([T.StructField(f, S) for f in EXCHANGE_BASE_FIELDS])
TICKER_SCHEMA = T.StructType([
    T.StructField("name", S),
    T.StructField("symbol", S),
    T.StructField("has_intraday", T.BooleanType()),
    T.StructField("has_eod", T.BooleanType()),
    T.StructField("country", S),
    T.StructField("stock_exchange", TICKER_EXCHANGE_SCHEMA),
])

PAGINATION_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType()) for f in ("limit", "offset", "count", "total")]
)

# Record schema of each API dataset kind.
DATASET_RECORDS = {
    "eod": EOD_SCHEMA,
    "intraday": INTRADAY_SCHEMA,
    "index": INDEX_SCHEMA,
    "exchanges": EXCHANGE_SCHEMA,
    "tickers": TICKER_SCHEMA,
}


def envelope_schema(record_schema: T.StructType) -> T.StructType:
    """The API response envelope: pagination plus a data array of records."""
    return T.StructType([
        T.StructField("pagination", PAGINATION_SCHEMA),
        T.StructField("data", T.ArrayType(record_schema)),
    ])


# A trade quote as published on a quotes.<MIC> topic.
QUOTE_MESSAGE_SCHEMA = T.StructType(
    [T.StructField(f, S) for f in ("date", "symbol", "exchange")]
    + [T.StructField(f, D) for f in ("open", "high", "low", "close", "last", "volume")]
)

# Positional messages: field names in wire order.
PRICE_MESSAGE_FIELDS = ["date", "ticker", "exchange", "prc_open", "prc_high", "prc_low"]
RESULT_MESSAGE_FIELDS = [
    "date", "ticker", "price_diff_srcs", "price_diff_vals", "price_diff_prc", "batch_id",
]
PRICE_TABLE_FIELDS = INTRADAY_FIELDS

# Topic records as stored by the topic store.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("slot", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
])

EOD_TABLE_SCHEMA = T.StructType(list(EOD_SCHEMA.fields) + [T.StructField("loaded_at", T.TimestampType())])
INTRADAY_TABLE_SCHEMA = T.StructType(
    list(INTRADAY_SCHEMA.fields) + [T.StructField("loaded_at", T.TimestampType())]
)

RATE_TYPE = T.DecimalType(18, 6)
PRICE_TYPE = T.DecimalType(18, 6)
BASE_TYPE = T.DecimalType(38, 12)
# Terms of a sum or difference: the result then fits BASE_TYPE.
TERM_TYPE = T.DecimalType(37, 12)
