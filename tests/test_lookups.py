import decimal
import os

import pytest

from spreadscan.session import work_dir
from spreadscan.sources.lookups import read_exchange_currencies, read_rates


def _write(spark, name, text):
    path = work_dir(spark, name).replace("file:", "")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_exchange_currency_csv(spark):
    # made up for the test: padded codes, a repeated row, an exchange without currency
    path = _write(spark, "csv-ex", "mic;country;currency\n XNAS;USA;USD\nXLON ;UK;GBP\n XNAS;USA;USD\nINDX;;\n")
    got = sorted(tuple(r) for r in read_exchange_currencies(spark, path).collect())
    assert got == [("INDX", None, None), ("XLON", "UK", "GBP"), ("XNAS", "USA", "USD")]


def test_rate_csv_is_exact(spark):
    # made up for the test: rates in the lookup layout
    path = _write(spark, "csv-fx", "currency;rate\nUSD;79.879767\n GBP;101.071649\nZAR;0\nUSD;79.879767\n")
    got = dict((r.currency, r.rate) for r in read_rates(spark, path).collect())
    assert got == {"USD": decimal.Decimal("79.879767"), "GBP": decimal.Decimal("101.071649"),
                   "ZAR": decimal.Decimal("0.000000")}


def test_conflicting_rates_fail(spark):
    # made up for the test: one currency with two different rates
    path = _write(spark, "csv-fx2", "currency;rate\nCHF;90.448874\nCHF;16.197342\n")
    with pytest.raises(Exception, match="conflicting rate rows for CHF"):
        read_rates(spark, path).collect()
