"""Fixed value lists and the schemas of the landed sources."""

from __future__ import annotations

from pyspark.sql import types as T

# The hospital departments, in the order the generators draw them.
DEPARTMENTS = ["Cardiology", "Neurology", "Orthopedics", "Pediatrics", "Oncology", "Emergency"]

# Stands for all patients who could not be identified.
UNIDENTIFIED_PATIENT = 999_999_999

# The chronic conditions a patient record may list.
CONDITIONS = ["Diabetes", "Hypertension", "Asthma", "Cancer", "Heart Disease"]

# The procedures a procedure record may name.
PROCEDURES = ["X-Ray", "MRI", "CT Scan", "Blood Test", "Surgery", "Physical Therapy"]

# Audit actions that count as reading a table (matched exactly, case-sensitive).
TABLE_READ_ACTIONS = ["getTable", "readTable"]

# Names of the landed-file columns that describe the file rather than the record.
FILE_COLUMNS = ["source_file", "landed_at"]

ADMISSIONS = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("discharge_date", T.DateType()),
    T.StructField("total_charges", T.DoubleType()),
    T.StructField("admit_source", T.StringType()),
])

VITALS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("chronic_conditions", T.ArrayType(T.StringType())),
    T.StructField("blood_pressure", T.StringType()),
    T.StructField("heart_rate", T.IntegerType()),
])

BILLING = T.StructType([
    T.StructField("billing_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("billing_date", T.DateType()),
    T.StructField("amount_billed", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
])

PROCEDURE_RECORDS = T.StructType([
    T.StructField("procedure_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("procedure_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("procedure_date", T.DateType()),
    T.StructField("cost", T.DoubleType()),
])

# Declared type of the gold daily revenue table.
DAILY_REVENUE_DDL = (
    "revenue_date DATE, department STRING, total_revenue DECIMAL(18,2), total_admissions INT, "
    "avg_length_of_stay DECIMAL(5,2), unique_patients INT, updated_at TIMESTAMP"
)

# Declared type of the patient metrics tables.
PATIENT_METRICS_DDL = "patient_id STRING, total_visits INT, total_revenue DECIMAL(18,2)"
