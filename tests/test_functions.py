"""Column helpers: lenient Java-style reads, Python-style printing, time texts and blank tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from vigilog import session
from vigilog.functions import json as J
from vigilog.functions import text as T

# Field values made up for the test: every JSON kind and awkward texts.
VALUES = ['"abc"', '" 7 "', '"+7"', '"-12"', '"3.9"', '"1e1"', '"abc"', '""', '"99999999999"', "5", "-5", "4294967299",
          "-2147483649", "2.5", "1.50", "100.0", "1e7", "12345678901234567890", "true", "false", "null",
          '[1, "a"]', '{"a": 1}', '{"z": [null, true, 1.50], "a": "x"}', '["a,null,b", {}]', "[]",
          '["it\'s", "say \\"it\'s\\"", "a\\nb", 1e20]', "1e-5", '"NaN"', '"Infinity"', '"  "', '"0x10"']


@pytest.fixture(scope="module")
def fields(spark):
    session.configure(spark)
    rows = [(i, '{"f": ' + v + "}") for i, v in enumerate(VALUES)] + [(len(VALUES), "{}")]
    df = spark.createDataFrame(rows, "i INT, value STRING").withColumn("p", J.parse_lenient(F.col("value")))
    return J.read_fields(df, F.col("p"), {
        "text": ("f", lambda f, k: J.java_text(f, "DEF", k)),
        "int": ("f", J.java_int),
        "dbl": ("f", J.java_double),
        "py": ("f", lambda f, k: J.python_text(f, "ABSENT", k, F.col("value"), "f")),
        "falsy": ("f", J.python_falsy),
        "kind": ("f", lambda f, k: k),
    }).collect()


def test_python_printing_and_truthiness(fields):
    for r in fields:
        if r.i == len(VALUES):
            assert (r.py, r.falsy, r.kind) == ("ABSENT", True, "absent")
            continue
        v = json.loads(VALUES[r.i])
        if isinstance(v, (dict, list)):
            assert r.py == str(v) and r.falsy == (not v)
        else:
            assert r.py == str(v), VALUES[r.i]
            assert r.falsy == (not v), VALUES[r.i]


def test_time_texts(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 8, 2, 6, 19, 120000),), (dt.datetime(2025, 1, 8, 2, 6, 19),)],
                               "ts TIMESTAMP")
    session.configure(spark)
    rows = df.select(T.utc_isoformat_z(F.col("ts")).alias("iso"), T.utc_millis_text(F.col("ts")).alias("ms"),
                     T.utc_seconds_text(F.col("ts")).alias("s"), T.utc_hour_bucket(F.col("ts")).alias("b")).collect()
    assert [tuple(r) for r in rows] == [
        ("2025-01-08T02:06:19.120000Z", "2025-01-08 02:06:19.12", "2025-01-08T02:06:19Z", "2025-01-08--02"),
        ("2025-01-08T02:06:19Z", "2025-01-08 02:06:19", "2025-01-08T02:06:19Z", "2025-01-08--02")]


def test_blank_and_utf8(spark):
    # Values made up for the test: white space of several kinds, and bytes that are not valid UTF-8.
    texts = ["", " ", "\t\n\r", "  ", "\x1c", " x ", "​"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "v STRING")
    got = [r.ok for r in df.select(T.has_visible_char(F.col("v")).alias("ok")).collect()]
    assert got == [False, False, False, False, False, True, True, False]
    raw = spark.createDataFrame([(bytearray(b"ok \xff\xfe end"),), (None,), (bytearray(b""),)], "b BINARY")
    decoded = [r.t for r in raw.select(T.decode_utf8(F.col("b")).alias("t")).collect()]
    assert decoded[0].startswith("ok ") and decoded[0].endswith(" end") and "�" in decoded[0]
    assert decoded[1:] == [None, ""]
