"""Physical-plan checks: no Python in the batch jobs, pushdown and pruning at the scan, top-k for
the audit report, and one shared exchange in the keyed scan."""

import os

import pytest

from wardflow.plans import audit, gold, operations, patients


def _folder(root):
    return os.path.join(root, "sf0.001")


def _final_plan(df) -> str:
    """The plan adaptive execution settled on, after running the DataFrame's own query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    gold.patient_summary_frame, patients.readmissions_30d_job, patients.care_episodes_job,
    operations.department_occupancy_daily_job, audit.audit_user_sessions_job, patients.patient_360_job,
])
def test_batch_jobs_stay_in_the_jvm(spark, data_root, job):
    plan = _final_plan(job(spark, _folder(data_root)))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_access_audit_pushes_filters_prunes_columns_and_uses_top_k(spark, data_root):
    df = audit.access_audit_job(spark, _folder(data_root))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "In(action_name, [getTable,readTable])" in plan and "GreaterThanOrEqual(event_date" in plan
    assert "response_status" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_keyed_scan_shuffles_its_input_once(spark, data_root):
    plan = _final_plan(patients.readmissions_30d_job(spark, _folder(data_root)))
    assert "ReusedExchange" in plan
