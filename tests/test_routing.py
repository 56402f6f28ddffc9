"""Seven hand-made records through the strict contract: acceptance, reasons and side."""

import datetime as dt

from pyspark.sql import functions as F

from complaintlake.operators import records as rec
from complaintlake.operators.contracts import read_contracts
from complaintlake.sources.tables import RECORD_SCHEMA, VALUE_FIELDS

HEADER = [
    "Date received", "Product", "Sub-product", "Issue", "Sub-issue", "Consumer complaint narrative",
    "Company public response", "Company", "State", "ZIP code", "Tags", "Consumer consent provided?",
    "Submitted via", "Date sent to company", "Company response to consumer", "Timely response?",
    "Consumer disputed?", "Complaint ID",
]
CONTRACT_ROWS = [
    ("strict", "feedback_id", ["Complaint ID"], False, "text", 1),
    ("strict", "created_at", ["Date received"], True, "datetime", 2),
    ("strict", "user_id", ["ZIP code"], False, "text", 3),
    ("strict", "channel", ["Submitted via"], False, "text", 4),
    ("strict", "rating", [], False, "float", 5),
    ("strict", "text", ["Consumer complaint narrative"], True, "text", 6),
]


def record(n, date, narrative):
    # Invented complaint: only the date and the narrative vary between records.
    values = {c: "" for c in VALUE_FIELDS}
    values.update(date_received=date, consumer_complaint_narrative=narrative, product="Mortgage",
                  company="Acme Bank", state="NY", zip_code="02139", complaint_id=str(1000 + n))
    values["rating"] = None
    return ("f.csv", n, *[values[c] for c in VALUE_FIELDS])


def test_strict_routing(spark):
    rows = [
        record(1, "2024-03-05", "Late fee charged twice"),
        record(2, "03/06/2024", ""),
        record(3, "2024-03-06", "  "),
        record(4, "2024-03-06", "\t"),
        record(5, "soon", "x"),
        record(6, "", ""),
        record(7, "3/7/2024 7:08", 'He said "pay", then,\r\nleft \\'),
    ]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    files = spark.createDataFrame([("f.csv", dt.datetime(2024, 4, 1), HEADER)], "file_name string, landed_at timestamp, header array<string>")
    contracts = read_contracts(spark.createDataFrame(
        CONTRACT_ROWS, "contract string, canonical string, candidates array<string>, required boolean, value_type string, position int"
    ))
    cr = rec.contract_records(records, files, contracts)
    got = {r["record_no"]: r for r in cr.select("record_no", "errors", "accepted", "side", "has_text", "summary", "text").collect()}
    assert [n for n in sorted(got) if got[n]["accepted"]] == [1, 3, 4, 7]
    assert got[2]["errors"] == ["required_missing:text"]
    assert got[5]["errors"] == ["created_at_parse_fail", "required_missing:created_at"]
    assert got[6]["errors"] == ["created_at_parse_fail", "required_missing:created_at", "required_missing:text"]
    assert [got[n]["side"] for n in (1, 3, 4, 7)] == ["textual", "nontextual", "textual", "textual"]
    assert (got[3]["has_text"], got[4]["has_text"]) == (False, False)
    assert got[3]["summary"] == "Product=Mortgage, Company=Acme Bank, State=NY"
    assert got[7]["text"] == 'He said "pay", then,\r\nleft \\'
    routing = {r["contract"]: r for r in rec.accept_reject_routing(cr).collect()}
    assert (routing["strict"]["records_in"], routing["strict"]["accepted"], routing["strict"]["rejected"]) == (7, 4, 3)
    assert cr.where(F.col("accepted")).count() == 4
