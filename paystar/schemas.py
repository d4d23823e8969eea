"""Table schemas and the payroll rules that several layers share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 delivered CSV fields, in file order (fields bind by position).
RAW_FIELDS = [
    "fiscal_year",
    "agency_name",
    "last_name",
    "first_name",
    "mid_init",
    "agency_start_date",
    "work_location_boro",
    "title_description",
    "leave_status",
    "base_salary",
    "pay_basis",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
]

# Business key of a staged record: there is no person id, so a person is names + start date.
BUSINESS_KEY = [
    "fiscal_year",
    "agency_name",
    "last_name",
    "first_name",
    "agency_start_date",
    "title_description",
]

# The part of the business key that tells people apart.
PERSON = ["first_name", "last_name", "agency_start_date"]

# Fields that must be present (not NULL, not blank) for a record to be staged.
REQUIRED_FIELDS = ["fiscal_year", "first_name", "last_name", "title_description"]

MONEY_FIELDS = ["base_salary", "regular_gross_paid", "total_ot_paid", "total_other_pay"]
HOUR_FIELDS = ["regular_hours", "ot_hours"]
MEASURES = [
    "base_salary",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
]

# A staging update overwrites these columns of a known key ...
UPDATED_COLUMNS = ["raw_id", "leave_status"] + MEASURES
# ... and never touches these, which keep the values of the first batch holding the key.
FROZEN_COLUMNS = ["mid_init", "work_location_boro", "pay_basis"]

# Maximum staged text lengths in characters.
LENGTH_LIMITS = {
    "agency_name": 100,
    "last_name": 50,
    "first_name": 50,
    "mid_init": 1,
    "work_location_boro": 50,
    "title_description": 100,
    "leave_status": 30,
    "pay_basis": 20,
}

# Staging reads raw ids in ranges of this width; the width is visible in results.
DEFAULT_BATCH_SIZE = 100_000

MONEY = T.DecimalType(14, 2)
HOURS = T.DecimalType(10, 2)

RAW_SCHEMA = T.StructType(
    [T.StructField("raw_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
    + [
        T.StructField("raw_loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("raw_id", T.LongType()),
        T.StructField("fiscal_year", T.ShortType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("mid_init", T.StringType()),
        T.StructField("agency_start_date", T.DateType()),
        T.StructField("work_location_boro", T.StringType()),
        T.StructField("title_description", T.StringType()),
        T.StructField("leave_status", T.StringType()),
        T.StructField("base_salary", MONEY),
        T.StructField("pay_basis", T.StringType()),
        T.StructField("regular_hours", HOURS),
        T.StructField("regular_gross_paid", MONEY),
        T.StructField("ot_hours", HOURS),
        T.StructField("total_ot_paid", MONEY),
        T.StructField("total_other_pay", MONEY),
        T.StructField("stg_loaded_at", T.TimestampNTZType()),
    ]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()

DIM_AGENCY_SCHEMA = T.StructType(
    [T.StructField("agency_id", T.LongType()), T.StructField("agency_name", T.StringType())]
)
DIM_TITLE_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.LongType()),
        T.StructField("title_description", T.StringType()),
        T.StructField("pay_basis", T.StringType()),
    ]
)
DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("work_location_boro", T.StringType()),
    ]
)
DIM_DATE_SCHEMA = T.StructType(
    [T.StructField("date_id", T.LongType()), T.StructField("fiscal_year", T.ShortType())]
)
DIM_EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("mid_init", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("agency_start_date", T.DateType()),
        T.StructField("leave_status", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("payroll_id", T.LongType()),
        T.StructField("fiscal_year", T.ShortType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("agency_id", T.LongType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("base_salary", MONEY),
        T.StructField("regular_hours", HOURS),
        T.StructField("regular_gross_paid", MONEY),
        T.StructField("ot_hours", HOURS),
        T.StructField("total_ot_paid", MONEY),
        T.StructField("total_other_pay", MONEY),
        T.StructField("total_compensation", MONEY),
        T.StructField("fact_loaded_at", T.TimestampNTZType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_hash", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Star tables: name -> (schema, surrogate id column, natural key columns).
DIMENSIONS = {
    "dim_agency": (DIM_AGENCY_SCHEMA, "agency_id", ["agency_name"]),
    "dim_title": (DIM_TITLE_SCHEMA, "title_id", ["title_description"]),
    "dim_location": (DIM_LOCATION_SCHEMA, "location_id", ["work_location_boro"]),
    "dim_date": (DIM_DATE_SCHEMA, "date_id", ["fiscal_year"]),
    "dim_employee": (
        DIM_EMPLOYEE_SCHEMA,
        "employee_id",
        ["first_name", "last_name", "agency_start_date"],
    ),
}

FACT_GRAIN = ["fiscal_year", "employee_id", "agency_id", "title_id"]

# The fact with natural attributes in place of ids, as loads return it.
NATURAL_FACT_COLUMNS = [
    "fiscal_year",
    "agency_name",
    "first_name",
    "last_name",
    "agency_start_date",
    "title_description",
    "work_location_boro",
    "base_salary",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
    "total_compensation",
]

SCHEMAS = {
    "payroll_raw": RAW_SCHEMA,
    "payroll_drops": DROPS_SCHEMA,
    "dim_agency": DIM_AGENCY_SCHEMA,
    "dim_title": DIM_TITLE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_employee": DIM_EMPLOYEE_SCHEMA,
    "fact_payroll": FACT_SCHEMA,
    "staging": STAGING_SCHEMA,
    "loaded_files": LEDGER_SCHEMA,
}
