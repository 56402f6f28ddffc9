"""Merge rules of the silver step on a hand-made two-load case."""

import datetime as dt

from pyspark.sql import functions as F

from complaintlake.operators import silver

T1 = dt.datetime(2024, 1, 1, 10)
T2 = dt.datetime(2024, 2, 1, 10)
COLS = silver.DETAIL_COLUMNS


def detail(spark, rows):
    schema = (
        "load_id string, row_num bigint, started_at timestamp, finished_at timestamp, feedback_id string, "
        "created_at timestamp, user_id string, channel string, rating double, text string, company string, "
        "product string, issue string, product_raw string, synthetic_summary string"
    )
    return spark.createDataFrame(rows, schema)


def row(load, n, t, key_text, channel, rating, product, created=dt.datetime(2024, 1, 1)):
    # Made-up complaint rows; the narrative doubles as the key so each case is one key.
    return (load, n, t, t, "id-" + key_text, created, "00000", channel, rating, key_text, "Acme", product, "i", product, None)


def cases(spark):
    a = [
        row("A", 1, T1, "k1", "Web", 3.0, "Card"),
        row("A", 2, T1, "k2", "Web", None, None),
        row("A", 3, T1, "k3", "Fax", 1.0, "Card"),
    ]
    b = [
        row("B", 1, T2, "k1", "Phone", None, "Loan"),
        row("B", 2, T2, "k2", None, 5.0, "Loan"),
        row("B", 3, T2, "k4", "Web", 2.0, "Loan"),
    ]
    return detail(spark, a), detail(spark, b)


def as_dict(df):
    return {r["text"]: r for r in df.collect()}


def test_upsert_rules(spark):
    a, b = cases(spark)
    out = as_dict(silver.replay(a.unionByName(b), silver.TEXTUAL))
    assert (out["k1"]["channel"], out["k1"]["rating"], out["k1"]["product"]) == ("Phone", 3.0, "Card")
    assert (out["k2"]["channel"], out["k2"]["rating"], out["k2"]["product"]) == ("Web", 5.0, None)
    assert (out["k3"]["channel"], out["k3"]["rating"], out["k3"]["last_seen_at"]) == ("Fax", 1.0, T1)
    assert (out["k4"]["first_seen_at"], out["k4"]["load_id"]) == (T2, "B")
    assert (out["k1"]["first_seen_at"], out["k1"]["last_seen_at"], out["k1"]["load_id"]) == (T1, T2, "A")


def test_fold_then_merge_equals_replay(spark):
    a, b = cases(spark)
    step1 = silver.replay(a, silver.TEXTUAL)
    step2 = silver.merge_into(step1, silver.replay(b, silver.TEXTUAL), silver.TEXTUAL)
    once = silver.replay(a.unionByName(b), silver.TEXTUAL)
    assert sorted(map(tuple, step2.collect())) == sorted(map(tuple, once.collect()))


def test_null_created_at_load_changes_nothing(spark):
    a, b = cases(spark)
    bad = b.withColumn("created_at", F.when(F.col("row_num") == 3, F.lit(None)).otherwise(F.col("created_at")))
    out = as_dict(silver.replay(a.unionByName(bad), silver.TEXTUAL))
    assert set(out) == {"k1", "k2", "k3"}
    assert out["k1"]["last_seen_at"] == T1


def test_repeated_key_within_load_folds_in_record_order(spark):
    rows = [row("A", 1, T1, "k1", "Web", None, "Card"), row("A", 2, T1, "k1", "Phone", 4.0, "Loan")]
    out = as_dict(silver.replay(detail(spark, rows), silver.TEXTUAL))
    assert (out["k1"]["channel"], out["k1"]["rating"], out["k1"]["product"]) == ("Phone", 4.0, "Card")
