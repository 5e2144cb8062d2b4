"""Jobs over stored bars, dictionaries and lookups: period figures, intraday checks, dictionary checks.

Default period: trade days 2024-03-04 to 2024-03-29; default pair XKRN / XHLD.
"""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.functions.columns import bar_time, utc_day
from spreadscan.operators import dictionary as D
from spreadscan.operators import eod as E
from spreadscan.operators import enrich
from spreadscan.operators import intraday as I
from spreadscan.plans.api_pages import flatten_exchanges, flatten_tickers
from spreadscan.schemas import EOD_TABLE_SCHEMA
from spreadscan.session import work_dir
from spreadscan.sources import lake, tables
from spreadscan.sources.inputs import read_table

PERIOD_START = "2024-03-04"
PERIOD_END = "2024-03-29"
EXCHANGE_A = "XKRN"
EXCHANGE_B = "XHLD"


def period_bars(spark, data_dir, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return E.latest_version(E.in_period(read_table(spark, data_dir, "eod_bars"), start, end))


def period_extremes(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return E.extremes(period_bars(spark, data_dir, start, end))


def period_averages(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return E.averages(period_bars(spark, data_dir, start, end))


def _figures(spark, data_dir, start, end):
    cur = enrich.currency_lookup(read_table(spark, data_dir, "exchange_currencies"))
    rates = enrich.rate_lookup(read_table(spark, data_dir, "fx_rates"))
    return E.base_figures(period_bars(spark, data_dir, start, end), cur, rates)


def period_spread(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                  exchange_a=EXCHANGE_A, exchange_b=EXCHANGE_B, target: tables.TableTarget | None = None) -> DataFrame:
    """Period figure differences between two exchanges, upserted into a table keyed by symbol."""
    res = E.pair_figures(_figures(spark, data_dir, start, end), exchange_a, exchange_b)
    target = target or tables.TableTarget(path=work_dir(spark, "period_spread"))
    return tables.merge(res, target, key=["symbol"], order=[])


def arbitrage_batch(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                    target: tables.TableTarget | None = None) -> DataFrame:
    """Period figure differences for every exchange pair of each symbol, upserted into a table."""
    res = E.all_pair_figures(_figures(spark, data_dir, start, end))
    target = target or tables.TableTarget(path=work_dir(spark, "arbitrage_batch"))
    return tables.merge(res, target, key=["symbol", "exchange_a", "exchange_b"], order=[])


def conform_eod(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.conform(read_table(spark, data_dir, "eod_bars"))[0]


def conform_eod_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.conform(read_table(spark, data_dir, "eod_bars"))[1]


def intraday_volume_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.volume_increments(read_table(spark, data_dir, "intraday_bars"))


def intraday_session_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.session_violations(read_table(spark, data_dir, "intraday_bars"))


def eod_intraday_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.close_reconciliation(read_table(spark, data_dir, "intraday_bars"), read_table(spark, data_dir, "eod_bars"))


def cross_listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cross_listed(read_table(spark, data_dir, "tickers"))


def exchange_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dictionary_check(read_table(spark, data_dir, "exchanges"),
                              read_table(spark, data_dir, "exchange_currencies"),
                              read_table(spark, data_dir, "fx_rates"))


def exchange_currency_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.clean_exchange_currencies(read_table(spark, data_dir, "exchange_currencies"))


def fx_rate_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.clean_rates(read_table(spark, data_dir, "fx_rates"))


def exchange_refresh(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None,
                     rejects: tables.TableTarget | None = None) -> DataFrame:
    """Stored exchange dictionary refreshed from fetched pages; unusable pages go to ``rejects`` with a reason."""
    fetched, bad = flatten_exchanges(read_table(spark, data_dir, "api_responses"))
    res = D.refresh_exchanges(read_table(spark, data_dir, "exchanges"), fetched)
    folder = work_dir(spark, "exchanges")
    tables.merge(bad, rejects or tables.TableTarget(path=f"{folder}/rejects"), key=["response_id", "position"], order=[])
    return tables.merge(res, target or tables.TableTarget(path=f"{folder}/table"), key=["mic"], order=[])


def lake_period_report(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                       path: str | None = None, target: tables.TableTarget | None = None) -> DataFrame:
    """Per symbol over a period, in one currency: averages, totals, and where its price was highest and lowest.

    Reads only the period's partitions of the bar lake at ``path``; without one, the stored bars are
    put into a new lake first.
    """
    if path is None:
        path = work_dir(spark, "lake-eod")
        lake.write(lake.prepare(read_table(spark, data_dir, "eod_bars"))[0], path)
    bars = lake.scan(spark, path, EOD_TABLE_SCHEMA, start=start, end=end).where("symbol IS NOT NULL")
    rates = enrich.daily_conversion(read_table(spark, data_dir, "exchange_currencies"),
                                    read_table(spark, data_dir, "fx_rate_history"))
    res = E.symbol_figures(enrich.with_daily_rate(
        E.latest_version(bars.select(*EOD_TABLE_SCHEMA.fieldNames())), rates, utc_day(bar_time("date"))))
    return tables.merge(res, target or tables.TableTarget(path=work_dir(spark, "lake-period-report")), key=["symbol"], order=[])


def dictionary_refresh(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """Stored ticker dictionary refreshed from fetched pages, written as a new table."""
    fetched, _ = flatten_tickers(read_table(spark, data_dir, "api_responses"))
    res = D.refresh_tickers(read_table(spark, data_dir, "tickers"), fetched)
    target = target or tables.TableTarget(path=work_dir(spark, "tickers"))
    return tables.merge(res, target, key=["symbol", "mic"], order=[])
