"""Jobs that stop half-way or are opened again later."""

import datetime as dt

import pytest
from complaintlake.operators.quality import ComplaintVersionsTable


def test_versions_table_goes_on_when_reopened(spark, tmp_path):
    files = spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 1, 2))], "file_name string, landed_at timestamp")
    part = lambda name: spark.createDataFrame([("c1", name, 1)], "complaint_id string, file_name string, record_no bigint")
    assert ComplaintVersionsTable(spark, str(tmp_path)).update(part("a"), files) == 1
    assert ComplaintVersionsTable(spark, str(tmp_path)).update(part("b"), files) == 2
    row = ComplaintVersionsTable(spark, str(tmp_path)).view().first()
    assert (row["file_name"], row["versions"], row["first_file_name"]) == ("b", 2, "a")
