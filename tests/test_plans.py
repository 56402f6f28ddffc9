"""Plan shape: native expressions in the record and silver steps, pruned scans."""

from complaintlake.plans import queries as q


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_step_runs_without_python(spark, sf0001):
    text = plan_text(q.record_validation(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_silver_replay_runs_without_python(spark, sf0001):
    text = plan_text(q.silver_textual_replay(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_record_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(q.lenient_rating_parse(spark, sf0001))
    assert "consumer_complaint_narrative" not in text.split("ReadSchema")[1].split("\n")[0]
