"""Avro binary encoding of flat records of doubles and strings, per the public Avro
specification, with an optional schema-registry header (a zero byte and a 4-byte
big-endian schema id).

Each field is a union ``["null", type]``: the branch index is written as a
zig-zag varint (0 for null, 1 for the value), a double as 8 little-endian bytes,
a string as its zig-zag varint byte length and UTF-8 bytes.

Spark's built-in ``to_avro``/``from_avro`` need the spark-avro package; this
module is the fallback, vectorised per Arrow batch with one small loop per row.
"""

from __future__ import annotations

import json
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    z = 0
    while True:
        if pos >= len(buf):
            raise ValueError("truncated varint")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")
    return (z >> 1) ^ -(z & 1), pos


def writer_schema(schema: T.StructType, name: str = "record") -> str:
    """The Avro writer schema (JSON) for a flat struct of doubles and strings."""
    kinds = {T.DoubleType(): "double", T.StringType(): "string"}
    return json.dumps({"type": "record", "name": name,
                       "fields": [{"name": f.name, "type": ["null", kinds[f.dataType]], "default": None}
                                  for f in schema.fields]})


def encode_row(values, kinds) -> bytes:
    out = bytearray()
    for v, k in zip(values, kinds):
        if v is None or (k == "double" and v != v and pd.isna(v)):
            out += b"\x00"
        elif k == "double":
            out += b"\x02" + struct.pack("<d", float(v))
        else:
            b = str(v).encode("utf-8")
            out += b"\x02" + _varint(len(b)) + b
    return bytes(out)


def decode_row(buf: bytes, kinds, start: int = 0) -> list:
    pos = start
    out = []
    for k in kinds:
        branch, pos = _read_varint(buf, pos)
        if branch == 0:
            out.append(None)
        elif branch != 1:
            raise ValueError("bad union branch")
        elif k == "double":
            if pos + 8 > len(buf):
                raise ValueError("truncated double")
            out.append(struct.unpack_from("<d", buf, pos)[0])
            pos += 8
        else:
            n, pos = _read_varint(buf, pos)
            if n < 0 or pos + n > len(buf):
                raise ValueError("truncated string")
            out.append(buf[pos:pos + n].decode("utf-8"))
            pos += n
    if pos != len(buf):
        raise ValueError("trailing bytes")
    return out


def _kinds(schema: T.StructType) -> list[str]:
    return ["double" if isinstance(f.dataType, T.DoubleType) else "string" for f in schema.fields]


def to_avro_value(schema: T.StructType, schema_id: int | None = None) -> Column:
    """Column expression: the struct of ``schema``'s columns as Avro bytes."""
    kinds = _kinds(schema)
    header = b"\x00" + struct.pack(">I", schema_id) if schema_id is not None else b""

    @pandas_udf(T.BinaryType())
    def enc(rec: pd.DataFrame) -> pd.Series:
        cols = [rec[f.name].astype(object).where(rec[f.name].notna(), None).tolist() for f in schema.fields]
        return pd.Series([header + encode_row(vals, kinds) for vals in zip(*cols)])

    return enc(F.struct(*[F.col(f.name) for f in schema.fields]))


def from_avro_value(value: Column, schema: T.StructType, header: bool = True) -> Column:
    """Column expression: struct ``r`` of the decoded fields and ``error`` (null when decoded)."""
    kinds = _kinds(schema)
    out_type = T.StructType([T.StructField("r", schema), T.StructField("error", T.StringType())])

    @pandas_udf(out_type)
    def dec(v: pd.Series) -> pd.DataFrame:
        rows, errors = [], []
        for b in v:
            try:
                if b is None:
                    raise ValueError("null value")
                b = bytes(b)
                start = 0
                if header:
                    if len(b) < 5:
                        raise ValueError("too short for header")
                    if b[0] != 0:
                        raise ValueError("wrong magic byte")
                    start = 5
                rows.append(dict(zip(schema.fieldNames(), decode_row(b, kinds, start))))
                errors.append(None)
            except (ValueError, UnicodeDecodeError, struct.error) as e:
                rows.append(None)
                errors.append(str(e))
        return pd.DataFrame({"r": rows, "error": errors})

    return dec(value)
