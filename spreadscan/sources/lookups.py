"""Lookup files: the exchange-to-currency list and the currency rates, both
semicolon-separated CSV with a header. Codes may be padded with spaces; rates are
read as exact decimals."""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.operators.dictionary import clean_exchange_currencies, clean_rates

EXCHANGE_CURRENCY_CSV_SCHEMA = "mic string, country string, currency string"
RATE_CSV_SCHEMA = "currency string, rate decimal(18,6)"


def read_exchange_currencies(spark: SparkSession, path: str) -> DataFrame:
    """MIC -> country, currency; trimmed, identical rows once, conflicting rows fail."""
    raw = spark.read.schema(EXCHANGE_CURRENCY_CSV_SCHEMA).options(
        sep=";", header=True, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True, mode="FAILFAST"
    ).csv(path)
    return clean_exchange_currencies(raw)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Currency -> exact decimal(18,6) rate; identical rows once, conflicting rates fail."""
    raw = spark.read.schema(RATE_CSV_SCHEMA).options(
        sep=";", header=True, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True, mode="FAILFAST"
    ).csv(path)
    return clean_rates(raw)
