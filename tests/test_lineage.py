"""The fate of records, changes between files and the backlog, on rows written by hand."""

import datetime as dt

import pytest
from test_loads_and_versions import NAMES, record

from complaintlake.operators import bronze, drift, lineage
from complaintlake.operators.contracts import read_contracts
from complaintlake.session import use_utc
from complaintlake.sources.tables import RECORD_SCHEMA, VALUE_FIELDS

FILES = "file_name string, landed_at timestamp, source_system string, header array<string>"
LOADS = "load_id string, file_name string, source_path string, load_path string, contract string, started_at timestamp, finished_at timestamp, status string"
CONTRACT = "contract string, canonical string, candidates array<string>, required boolean, value_type string, position int"
DAY = "2024-03-05"


@pytest.fixture(autouse=True)
def utc(spark):
    use_utc(spark)


def test_fate_of_each_record(spark):
    complaint = lambda file, n, key, date=DAY, text="": record(file, n, key, date_received=date, company="Acme", consumer_complaint_narrative=text)
    rows = [
        complaint("a", 1, "1", text="late fee"), complaint("a", 2, "1", text="late fee"), complaint("a", 3, "2"), complaint("a", 4, "3", "never"),
        complaint("b", 1, "4", text="hidden fee"), complaint("b", 2, "5"), complaint("b", 3, "6", ""),
        complaint("c", 1, "7"), complaint("c", 2, "8", "never"),
    ]
    day = lambda n: dt.datetime(2024, 4, n)
    runs = [("A", "a", "contract", "c", 1), ("B", "b", "bulk", None, 2), ("C", "c", "bulk", None, 3), ("D", "a", "contract", "c", 4)]
    loads = spark.createDataFrame([(i, f, "/x", p, c, day(n), day(n), "success") for i, f, p, c, n in runs] + [("E", "a", "/x", "bulk", None, day(5), None, "started")], LOADS)
    files = spark.createDataFrame([(f, day(1), "s", NAMES) for f in "abc"], FILES)
    fields = {"created_at": ("date received", "datetime"), "text": ("consumer complaint narrative", "text"), "feedback_id": ("complaint id", "text")}
    contract = [("c", f, [h], f == "created_at", t, i) for i, (f, (h, t)) in enumerate(fields.items())]
    contract += [("c", f, [], False, "text", i) for i, f in enumerate(("user_id", "channel", "rating"), 3)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    taken = bronze.contract_load_rows(records, files, loads, read_contracts(spark.createDataFrame(contract, CONTRACT)))
    got = lineage.record_lineage(taken, bronze.bulk_load_rows(records, loads), loads).collect()
    assert sorted((r.load_id, r.record_no, r.outcome, r.side) for r in got) == [
        ("A", 1, "inserted", "textual"), ("A", 2, "updated", "textual"), ("A", 3, "inserted", "nontextual"), ("A", 4, "rejected", None),
        ("B", 1, "inserted", "textual"), ("B", 2, "blocked", "nontextual"), ("B", 3, "blocked", "nontextual"),
        ("C", 1, "aborted", None), ("C", 2, "aborted", None),
        ("D", 1, "updated", "textual"), ("D", 2, "updated", "textual"), ("D", 3, "updated", "nontextual"), ("D", 4, "rejected", None),
    ]
    assert all((r.feedback_key is None) == (r.side is None) for r in got)
    assert len({r.feedback_key for r in got if r.outcome in ("inserted", "updated")}) == 3


def test_drift_between_files_of_one_source(spark):
    rows = [
        record("a", 1, "1", state="NY"), record("a", 2, "2", state="LA"), record("a", 3, "3", state=None), record("a", 4, ""),
        record("b", 1, "1", state="NY", rating="5"), record("b", 2, "9", state="ny", rating="5"), record("b", 3, "9", state="TX"), record("b", 4, "2", state="TX"),
        record("other", 1, "9", state="TX"),
    ]
    at = dt.datetime(2024, 4, 1)
    landed = [("b", at, "s", [*NAMES, "Stars"]), ("a", at, "s", NAMES[:9]), ("void", dt.datetime(2024, 5, 1), "s", []), ("other", at, "t", NAMES)]
    report = drift.feed_drift_report(spark.createDataFrame(rows, RECORD_SCHEMA), spark.createDataFrame(landed, FILES)).collect()
    assert len(report) == 2 * len(VALUE_FIELDS)
    got = {(r.file_name, r.field): tuple(r)[1:2] + tuple(r)[3:] for r in report}
    assert got["b", "state"] == ("a", "State", "State", 1.0, 0.5, 0.75)
    assert got["b", "complaint_id"] == ("a", "Complaint ID", None, 1.0, 0.75, 0.5)
    assert got["b", "rating"] == ("a", "Stars", None, 0.5, 0.0, 1.0)
    assert got["b", "tags"] == ("a", "Tags", None, 0.0, 0.0, None)
    assert got["void", "state"] == ("b", None, "State", None, 1.0, None)
