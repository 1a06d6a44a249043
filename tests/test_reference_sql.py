"""Each batch job equals its reference SQL (run on DuckDB) over the sample tables."""

import os

import pytest

from compare import compare, duck_views
from wardflow.plans import reference_sql, reference_sql_names
from wardflow.plans import audit, costs, data_quality, gold, history, journeys, operations, patients, silver

JOBS = {
    "silver_admissions": silver.silver_admissions_job, "silver_vitals": silver.silver_vitals_job,
    "silver_billing": silver.silver_billing_job, "silver_procedures": silver.silver_procedures_job,
    "dedup_vitals_latest": silver.dedup_vitals_latest_job, "department_metrics": gold.department_metrics_job,
    "department_metrics_canonical": gold.department_metrics_canonical_job,
    "daily_revenue": gold.daily_revenue_job, "patient_summary": gold.patient_summary_job,
    "patient_summary_current": gold.patient_summary_current_job, "patient_metrics_table": gold.patient_metrics_tables_job,
    "risk_level_summary": patients.risk_level_summary_job, "top_patients_by_charges": patients.top_patients_by_charges_job,
    "department_risk_mix": patients.department_risk_mix_job,
    "high_risk_recent_admissions": patients.high_risk_recent_admissions_job,
    "orphan_admissions": patients.orphan_admissions_job,
    "patients_without_admissions": patients.patients_without_admissions_job,
    "admission_frequency_histogram": patients.admission_frequency_histogram_job,
    "undischarged_admissions": patients.undischarged_admissions_job, "readmissions_30d": patients.readmissions_30d_job,
    "care_episodes": patients.care_episodes_job,
    "readmission_rates_monthly": patients.readmission_rates_monthly_job, "vitals_pressure_readings": patients.vitals_pressure_readings_job,
    "risk_level_changes": patients.risk_level_changes_job, "patient_360": patients.patient_360_job,
    "los_percentiles": operations.los_percentiles_job,
    "department_occupancy_daily": operations.department_occupancy_daily_job,
    "department_revenue_yoy": operations.department_revenue_yoy_job,
    "department_financials_monthly": operations.department_financials_monthly_job,
    "procedure_mix_monthly": operations.procedure_mix_monthly_job,
    "billing_daily_department": operations.billing_daily_department_job,
    "quality_rule_counts": data_quality.quality_rule_counts_job,
    "admissions_quarantine": data_quality.admissions_quarantine_job,
    "department_text_variants": data_quality.department_text_variants_job,
    "late_arrivals_monthly": data_quality.late_arrivals_monthly_job,
    "file_quality_report": data_quality.file_quality_report_job,
    "admission_change_log": data_quality.admission_change_log_job,
    "revenue_restatements": data_quality.revenue_restatements_job,
    "admission_cost_statement": costs.admission_cost_statement_job,
    "patient_timeline": journeys.patient_timeline_job, "readmission_curve": journeys.readmission_curve_job,
    "access_audit": audit.access_audit_job, "audit_events_clean": audit.audit_events_clean_job,
    "audit_user_daily_activity": audit.audit_user_daily_activity_job,
    "audit_table_popularity": audit.audit_table_popularity_job,
    "audit_action_counts_daily": audit.audit_action_counts_daily_job,
    "audit_denied_access": audit.audit_denied_access_job,
    "audit_user_table_first_last": audit.audit_user_table_first_last_job,
    "audit_user_sessions": audit.audit_user_sessions_job,
    "audit_session_summary_daily": audit.audit_session_summary_daily_job,
    "upsert_silver_admissions": history.upsert_silver_admissions_job, "vitals_history": history.vitals_history_job,
}


def _folder(root):
    odd = os.path.join(root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def duck(data_root):
    return duck_views(_folder(data_root))


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, duck, name):
    got = JOBS[name](spark, _folder(data_root)).toPandas()
    want = duck.execute(reference_sql(name)).df()
    assert compare(got, want) is None
