import json
import struct

import pytest
from pyspark.sql import functions as F

from spreadscan.functions import avro
from spreadscan.plans import transport
from spreadscan.plans.avro_records import decode_bars, encode_bars
from spreadscan.schemas import EOD_FIELDS, EOD_SCHEMA, RESULT_MESSAGE_FIELDS
from tests.fixtures import feed


def test_avro_bytes_follow_the_specification(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("s", T.StringType()),
                           T.StructField("n", T.StringType())])
    df = spark.createDataFrame([(1.0, "a", None)], schema)
    value = df.select(avro.to_avro_value(schema, schema_id=7).alias("v")).first().v
    assert bytes(value) == b"\x00" + struct.pack(">I", 7) + b"\x02" + struct.pack("<d", 1.0) + b"\x02\x02a" + b"\x00"
    assert json.loads(avro.writer_schema(schema))["fields"][0]["type"] == ["null", "double"]


def test_avro_round_trip_keeps_nulls(spark, small_dir):
    from spreadscan.sources.inputs import read_table

    bars = read_table(spark, small_dir, "eod_bars").select(*EOD_FIELDS)
    back, bad = decode_bars(encode_bars(bars, schema_id=1))
    assert bad.count() == 0
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0


def test_avro_rejects_malformed_values(spark):
    # made up for the test: a wrong magic byte, a short value, a truncated double
    vals = spark.createDataFrame([(b"\x01\x00\x00\x00\x01\x00",), (b"\x00\x00",), (b"\x00\x00\x00\x00\x01\x02\x00",)],
                                 "value binary")
    reasons = sorted(r.reason for r in decode_bars(vals)[1].collect())
    assert reasons == ["too short for header", "truncated double", "wrong magic byte"]


def test_positional_price_messages(spark):
    # made up for the test: a complete message, a short one, one with padded fields
    rows = [("pm.XA", 0, 1, "2024-01-02 10:00:00", "A", "2024-01-02T10:00:00+0000,A,XA,1.0,,0.5"),
            ("pm.XA", 0, 2, "2024-01-02 10:00:00", "A", "2024-01-02T10:00:00+0000,A,XA,1.0"),
            ("pm.XA", 0, 3, "2024-01-02 10:00:00", "A", " d , t ,XA,1,2,3")]
    ok, bad = transport.parse_price_messages(feed(spark, rows))
    got = sorted(tuple(r) for r in ok.collect())
    assert got[0][3:] == ("2024-01-02T10:00:00+0000", "A", "XA", "1.0", None, "0.5")
    assert got[1][3:5] == (" d ", " t ")
    assert [r.msg_offset for r in bad.collect()] == [2]


def test_result_messages_round_trip(spark):
    # made up for the test: one result message and one with too few fields
    text = "2024-02-05T10:00:00+0000,AAA,XKRN/XHLD,100.500000/99.000000,1.515152,17"
    rows = [("arb.results", 0, 1, "2024-02-05 10:16:00", "AAA", text),
            ("arb.results", 0, 2, "2024-02-05 10:16:00", "AAA", "a,b,c")]
    ok, bad = transport.parse_result_messages(feed(spark, rows))
    r = ok.collect()[0]
    assert [getattr(r, f) for f in RESULT_MESSAGE_FIELDS] == text.split(",")
    assert transport.encode_result_messages(ok).first().value == text
    assert bad.count() == 1


def test_json_encode_leaves_out_nulls(spark, small_dir):
    from spreadscan.sources.inputs import read_table

    bars = read_table(spark, small_dir, "eod_bars")
    for row, rec in zip(bars.collect(), transport.encode_eod_json(bars).collect()):
        value = json.loads(rec.value)
        assert rec.key == row.symbol
        assert value == {f: row[f] for f in EOD_FIELDS if row[f] is not None}


def test_price_table_reads_back(spark, small_dir):
    t = transport.price_table(spark, small_dir)
    from spreadscan.sources.inputs import read_table

    src = read_table(spark, small_dir, "intraday_bars").drop("loaded_at")
    back = t.select("date", "symbol", "exchange", *[F.col(c).cast("double").alias(c)
                                                    for c in ("open", "high", "low", "close", "last", "volume")])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert dict(t.dtypes)["volume"] == "string"


def test_empty_union_has_the_schema(spark):
    assert transport.union_batches([]).schema.fieldNames() == EOD_FIELDS + ["loaded_at"]
    assert transport.union_batches([]).count() == 0


def test_schema_has_fifteen_eod_fields():
    assert len(EOD_SCHEMA.fields) == 15


def test_avro_row_codec_round_trip_property():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    kinds = ["double", "string", "double", "string"]
    row = st.tuples(st.one_of(st.none(), st.floats(allow_nan=False)), st.one_of(st.none(), st.text()),
                    st.one_of(st.none(), st.floats(allow_nan=False)), st.one_of(st.none(), st.text()))

    @settings(max_examples=300, deadline=None)
    @given(row)
    def check(values):
        assert tuple(avro.decode_row(avro.encode_row(values, kinds), kinds)) == values

    check()


def test_avro_varint_property():
    from hypothesis import given
    from hypothesis import strategies as st

    @given(st.integers(min_value=-(2**63), max_value=2**63 - 1))
    def check(n):
        assert avro._read_varint(avro._varint(n), 0) == (n, len(avro._varint(n)))

    check()


def test_only_whole_objects_are_quotes(spark):
    from spreadscan.operators.quotes import decode_quotes

    # Deliberately corrupted messages, made up for the test.
    whole = ['{"last":1}', ' {"last":1}\n', '{"last":1,"symbol":"a]b"}', '{"last":1,"more":[{"x":1}]}']
    broken = ['{"last":1}] junk', '{"last":1}]', '{"last":1}] {}', '{"last":1} junk', '{"last":1', '[1]', ']', '']
    rows = spark.createDataFrame([(t.encode(),) for t in whole + broken], "msg_value binary")
    assert {bytes(r.msg_value).decode() for r in decode_quotes(rows).where("is_object").collect()} == set(whole)
