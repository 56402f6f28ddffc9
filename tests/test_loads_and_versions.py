"""Bulk loads that fail one by one, a warehouse from its first moment on, and complaint versions."""

import datetime as dt
import json

import pytest

from complaintlake.operators import preview, quality
from complaintlake.operators.contracts import read_contracts
from complaintlake.operators.warehouse import Warehouse
from complaintlake.session import use_utc
from complaintlake.sources.tables import RECORD_FIELDS, RECORD_SCHEMA

NAMES = [
    "Date received", "Product", "Sub-product", "Issue", "Sub-issue", "Consumer complaint narrative", "Company public response",
    "Company", "State", "ZIP code", "Tags", "Consumer consent provided?", "Submitted via", "Date sent to company",
    "Company response to consumer", "Timely response?", "Consumer disputed?", "Complaint ID",
]


def line(date, number, text="", fields=18):
    """A made-up complaint record as CSV."""
    values = [date, "Card", "", "Fee", "", text, "", "Acme", "NY", "10001", "", "", "Web", date, "", "Yes", "", number]
    return ",".join([*values, "extra"][:fields])


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    use_utc(spark)
    folder = tmp_path_factory.mktemp("landed")
    files = {
        "good.csv": [line("2024-03-05", "1", "charged twice"), line("", "2")],
        "wide.csv": [line("never", "1"), line("2024-03-05", "2"), line("2024-03-05", "3", fields=19), line("2024-03-05", "4", fields=5)],
        "undated.csv": [line("2024-03-05", "1"), line("2024-02-30", "2"), line("never", "3")],
        "empty.csv": [],
    }
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{x}\n" for x in [",".join(NAMES), *lines]))
    rows = [(n, str(folder / n), "\n", 19 if n == "wide.csv" else 18) for n in files]
    return spark.createDataFrame(rows, "file_name string, path string, line_sep string, n_fields int")


def test_first_load_of_an_empty_warehouse(spark, landed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.setup()
    assert {r.name: r.rows for r in warehouse.row_counts().collect()} == dict.fromkeys(warehouse.tables(), 0)
    assert spark.table("gold_daily_product_counts").columns == ["day", "product", "n"]
    contract = [("c", "created_at", ["date received"], True, "datetime", 1), ("c", "text", ["consumer complaint narrative"], False, "text", 2)]
    contract += [("c", n, [], False, "text", i) for i, n in enumerate(("feedback_id", "user_id", "channel", "rating"), 3)]
    contracts = read_contracts(spark.createDataFrame(contract, "contract string, canonical string, candidates array<string>, required boolean, value_type string, position int"))
    at = dt.datetime(2024, 4, 1)
    load = spark.createDataFrame(
        [("A", "good.csv", "/x", "contract", "c", at, at, "success")],
        "load_id string, file_name string, source_path string, load_path string, contract string, started_at timestamp, finished_at timestamp, status string",
    )
    warehouse.load(landed, load, contracts)
    warehouse.setup()
    counts = {r.name: r.rows for r in warehouse.row_counts().collect()}
    assert counts == {n: 0 if n == "silver.feedback_nontextual" else 1 for n in warehouse.tables()}
    row = spark.table("silver_feedback_textual").first()
    assert (row.text, row.company, row.product, row.issue, row.last_seen_at) == ("charged twice", "Acme", "Card", "Fee", at)


def record(file, number, complaint, **fields):
    return (file, number, *[complaint if c == "complaint_id" else fields.get(c, "") for c in RECORD_FIELDS], fields.get("rating"))


def test_versions_of_complaints(spark):
    one, two = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        record("a", 1, "7", state="NY"), record("a", 2, "7", state="NY", rating="5"), record("a", 3, "7", state="LA", company=None),
        record("b", 1, "7", state="NY"), record("a", 4, ""), record("a", 5, None), record("b", 2, "8"),
    ]
    files = spark.createDataFrame([("a", one), ("b", two)], "file_name string, landed_at timestamp")
    got = {tuple(map(str, r)) for r in quality.complaint_version_history(spark.createDataFrame(rows, RECORD_SCHEMA), files).collect()}
    want = [
        ("7", 1, one, one, 2, []), ("7", 2, one, two, 1, ["company", "state"]), ("7", 3, two, None, 1, ["company", "state"]), ("8", 1, two, None, 1, []),
    ]
    assert got == {tuple(map(str, r)) for r in want}


def test_long_integers_in_previews(spark):
    numbers = ["1" * 45, "+007", "-0", "-12"]
    rows = [record("a", i, n, state="NY") for i, n in enumerate(numbers, 1)]
    headers = spark.createDataFrame([("a", NAMES)], "file_name string, header array<string>")
    got = preview.preview_json(spark.createDataFrame(rows, RECORD_SCHEMA), headers).orderBy("record_no").collect()
    assert [json.loads(r.record_json)["Complaint ID"] for r in got] == [int(n) for n in numbers]
    assert json.loads(got[0].record_json)["State"] == "NY"
