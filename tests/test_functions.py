"""Column functions on hand-made values, including awkward ones."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from complaintlake.functions.chunking import window_starts
from complaintlake.functions.keys import nontextual_key, textual_key, utc_timestamp_text
from complaintlake.functions.numbers import lenient_double
from complaintlake.functions.text import has_nonspace_text, has_real_text, strip_whitespace
from complaintlake.functions.timestamps import normalise_timestamp, written_date_midnight


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_timestamp_layouts(spark):
    vals = [
        "2024-3-5", "2024-03-05T01:02:03.5Z", "2024-03-05 01:02", "2024-03-05T01:02:03+02:00",
        "3/7/2024 7:08", "03/05/2024", " 2024-03-05 01:02:03 ", "2024-03-05T07:08:09",
        "2024-03-05T07:08:09.123456Z",
    ]
    got = one_col(spark, vals, normalise_timestamp)
    assert got == [
        dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 1, 2, 3, 500000), dt.datetime(2024, 3, 5, 1, 2),
        dt.datetime(2024, 3, 4, 23, 2, 3), dt.datetime(2024, 3, 7, 7, 8), dt.datetime(2024, 3, 5),
        dt.datetime(2024, 3, 5, 1, 2, 3), dt.datetime(2024, 3, 5, 7, 8, 9), dt.datetime(2024, 3, 5, 7, 8, 9, 123456),
    ]


def test_timestamp_rejects(spark):
    vals = ["2024-02-30", "03/05/24", "2024", "2024-03", "12:30:00", "", None, "not a date", "N/A", "tomorrow"]
    assert one_col(spark, vals, normalise_timestamp) == [None] * len(vals)


def test_written_date_ignores_offset(spark):
    got = one_col(spark, ["2024-03-05T23:30:00-05:00", "3/7/2024 7:08", "", "2024-02-30"], written_date_midnight)
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 7), None, None]


def test_lenient_rating(spark):
    vals = ["4.5", " 4 ", "1e2", "1_0", "abc", "4d", "0x1p3", "", "five", "n/a", "1e0", "3.0", ".5", "1__0", "NaN", "-inf"]
    got = one_col(spark, vals, lenient_double)
    assert got[:13] == [4.5, 4.0, 100.0, 10.0, None, None, None, None, None, None, 1.0, 3.0, 0.5]
    assert got[13] is None
    assert math.isnan(got[14]) and got[15] == float("-inf")


def test_three_kinds_of_blank(spark):
    # Invented narratives: plain, tab-only, no-break space only, ideographic space only, two spaces.
    vals = ["x", "\t", " ", "　", "  ", None]
    assert one_col(spark, vals, has_real_text) == [True, False, False, False, False, False]
    assert one_col(spark, vals, has_nonspace_text) == [True, True, True, True, False, False]
    assert one_col(spark, ["  a\t　"], strip_whitespace) == ["a"]


def test_keys_match_known_digests(spark):
    df = spark.createDataFrame(
        [("Late fee charged twice", dt.datetime(2024, 3, 5), "02139", "1001", "Acme Bank", None)],
        "text string, ts timestamp, uid string, fid string, company string, product string",
    )
    r = df.select(textual_key("text", "ts", "uid", "fid", "company")).first()[0]
    assert r == "f292066e41bf57645c194817c1378a48c0a0c3d1d19694f75f331d848df0ff2b"
    df2 = spark.createDataFrame(
        [(dt.datetime(2024, 3, 6), "10001", "1002", "Acme Bank", "Mortgage")],
        "ts timestamp, uid string, fid string, company string, product string",
    )
    r2 = df2.select(nontextual_key("ts", "uid", "fid", "company", "product")).first()[0]
    assert r2 == "2223367669ac82befb4e2296670ca6552793442f7317030d927ced04a7a69532"
    df3 = spark.createDataFrame([("Café ☕", dt.datetime(2024, 3, 5, 1, 2, 10, 500000))], "text string, ts timestamp")
    r3 = df3.select(textual_key("text", "ts", F.lit(None), F.lit(None), F.lit(None))).first()[0]
    assert r3 == "f1de74085786d0acfc74807126e935e02a27171dc723fbff98d96c1d7fe13460"
    assert df3.select(utc_timestamp_text("ts")).first()[0] == "2024-03-05 01:02:10.5+00"


def test_chunk_lengths(spark):
    lengths = [0, 1, 800, 801, 1480, 1481, 2000]
    df = spark.createDataFrame([("a" * n,) for n in lengths] + [(None,)], "t string")
    starts = [r[0] for r in df.select(window_starts("t")).collect()]
    got = [[min(800, n - s) for s in st] for n, st in zip(lengths + [0], starts)]
    assert got == [[], [1], [800], [800, 121], [800, 800], [800, 800, 121], [800, 800, 640], []]


def test_offsets_up_to_a_day(spark):
    vals = ["2024-03-05T10:00:00+19:30", "2024-03-05T10:00:00-23:59", "2024-03-05 01:00+02:00", "2024-03-05T10:00:00+24:00", "2024-03-05T10:00:00+05:60"]
    assert one_col(spark, vals, normalise_timestamp) == [
        dt.datetime(2024, 3, 4, 14, 30), dt.datetime(2024, 3, 6, 9, 59), dt.datetime(2024, 3, 4, 23), None, None
    ]
    assert one_col(spark, vals, written_date_midnight) == [dt.datetime(2024, 3, 5)] * 3 + [None] * 2
