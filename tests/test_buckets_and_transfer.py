import datetime as dt

import pytest
from pyspark.sql import functions as F

from spreadscan.plans import transport
from spreadscan.session import work_dir
from spreadscan.sources import tables


def _files(spark, target):
    return {r[0] for r in spark.read.parquet(target.path).select(F.input_file_name()).distinct().collect()}


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, partition_by):
    target = tables.TableTarget(path=work_dir(spark, "t-buckets"), partition_by=partition_by, buckets=8)
    rows = lambda pairs: spark.createDataFrame([(k, "d1", v) for k, v in pairs], "k int, day string, v int")
    assert tables.merge(rows([]), target, key=["k"], order=[]).isEmpty()  # a stream's first batch may be empty
    tables.merge(rows([(i, i) for i in range(100)] + [(None, 1)]), target, key=["k"], order=[])
    before = _files(spark, target)
    merged = tables.merge(rows([(3, -1), (None, -2)]), target, key=["k"], order=[])
    assert merged.columns == tables.read(spark, target).columns and set(merged.columns) == {"k", "day", "v"}
    want = {i: i for i in range(100)} | {3: -1, None: -2}
    assert {r.k: r.v for r in merged.collect()} == want and merged.count() == 101
    assert 0 < len(before - _files(spark, target)) <= 2 < len(before)
    with pytest.raises(ValueError):
        tables.merge(rows([(3, 0)]), tables.TableTarget(path=target.path, partition_by=partition_by, buckets=4), ["k"], [])


def test_transfer_copies_only_new_loads(spark, monkeypatch):
    root = work_dir(spark, "t-transfer")
    target = tables.TableTarget(path=f"{root}/table")
    at = lambda day: dt.datetime(2024, 3, day)
    rows = lambda *values: spark.createDataFrame(list(values), "v int, loaded_at timestamp")
    stored = lambda: sorted(r.v for r in tables.read(spark, target).collect())
    first = rows((1, at(1)), (1, at(1)), (2, at(2)), (3, None))
    assert transport.transfer_new(first, target, f"{root}/log") == 0 and stored() == [1, 1, 2, 3]
    assert transport.transfer_new(first, target, f"{root}/log") is None and stored() == [1, 1, 2, 3]

    # The job dies after its rows are written, but before it notes that.
    more = first.unionByName(rows((4, at(3)), (5, at(4))))
    with monkeypatch.context() as m:
        m.setattr(transport.progress, "close", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            transport.transfer_new(more, target, f"{root}/log")
    assert transport.transfer_new(more, target, f"{root}/log") == 1 and stored() == [1, 1, 2, 3, 4, 5]
