"""Column names, widths and Spark types of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ("disaster_number", "pw_number")

# Source field name in the API record -> column of the project table, in table order.
SOURCE_FIELDS: dict[str, str] = {
    "disasterNumber": "disaster_number",
    "declarationDate": "declaration_date",
    "incidentType": "incident_type",
    "pwNumber": "pw_number",
    "applicationTitle": "application_title",
    "applicantId": "applicant_id",
    "damageCategoryCode": "damage_category_code",
    "damageCategoryDescrip": "damage_category_descrip",
    "projectStatus": "project_status",
    "projectProcessStep": "project_process_step",
    "projectSize": "project_size",
    "county": "county",
    "countyCode": "county_code",
    "stateAbbreviation": "state_abbreviation",
    "stateNumberCode": "state_number_code",
    "projectAmount": "project_amount",
    "federalShareObligated": "federal_share_obligated",
    "totalObligated": "total_obligated",
    "lastObligationDate": "last_obligation_date",
    "firstObligationDate": "first_obligation_date",
    "mitigationAmount": "mitigation_amount",
    "gmProjectId": "gm_project_id",
    "gmApplicantId": "gm_applicant_id",
    "lastRefresh": "last_refresh",
    "hash": "hash_value",
}

# Stored widths of the text columns, in characters (code points).
TEXT_WIDTHS: dict[str, int] = {
    "incident_type": 100,
    "pw_number": 50,
    "application_title": 500,
    "applicant_id": 50,
    "damage_category_code": 10,
    "damage_category_descrip": 255,
    "project_status": 50,
    "project_process_step": 100,
    "project_size": 50,
    "county": 100,
    "county_code": 10,
    "state_abbreviation": 10,
    "state_number_code": 10,
    "gm_project_id": 50,
    "gm_applicant_id": 50,
}
HASH_WIDTH = 64

DATE_COLUMNS = ("declaration_date", "last_obligation_date", "first_obligation_date", "last_refresh")
AMOUNT_COLUMNS = ("project_amount", "federal_share_obligated", "total_obligated", "mitigation_amount")
AUDIT_COLUMNS = ("created_at", "updated_at")

# Exact strings that stand for a missing value in the source (case-sensitive, untrimmed).
NULL_SENTINELS = ("NaT", "nan", "None", "")

MONEY = T.DecimalType(18, 2)
WIDE_MONEY = T.DecimalType(28, 2)
TS = T.TimestampNTZType()


def _project_type(column: str) -> T.DataType:
    if column == "disaster_number":
        return T.IntegerType()
    if column in DATE_COLUMNS or column in AUDIT_COLUMNS:
        return TS
    if column in AMOUNT_COLUMNS:
        return MONEY
    return T.StringType()


PROJECT_COLUMNS: tuple[str, ...] = tuple(SOURCE_FIELDS.values()) + AUDIT_COLUMNS
VALUE_COLUMNS: tuple[str, ...] = tuple(c for c in SOURCE_FIELDS.values() if c not in KEY)

PROJECT_SCHEMA = T.StructType([T.StructField(c, _project_type(c), c not in KEY) for c in PROJECT_COLUMNS])

METRICS_SCHEMA = T.StructType([
    T.StructField("fact_key", T.LongType(), False),
    T.StructField("disaster_number", T.IntegerType()),
    T.StructField("state_abbreviation", T.StringType()),
    T.StructField("declaration_date", TS),
    T.StructField("total_projects", T.IntegerType()),
    T.StructField("total_funding", MONEY),
    T.StructField("avg_project_amount", MONEY),
    T.StructField("max_project_amount", MONEY),
    T.StructField("small_projects", T.IntegerType()),
    T.StructField("medium_projects", T.IntegerType()),
    T.StructField("large_projects", T.IntegerType()),
    T.StructField("last_updated", TS),
])

SAMPLES_SCHEMA = T.StructType([
    T.StructField("project_id", T.LongType(), False),
    T.StructField("disaster_number", T.IntegerType()),
    T.StructField("state_abbreviation", T.StringType()),
    T.StructField("declaration_date", TS),
    T.StructField("project_amount", MONEY),
    T.StructField("damage_category", T.StringType()),
    T.StructField("project_size", T.StringType()),
    T.StructField("is_large_project", T.BooleanType()),
    T.StructField("amount_category", T.StringType()),
    T.StructField("last_updated", TS),
])
SAMPLES_WIDTHS = {"state_abbreviation": 10, "damage_category": 100, "project_size": 50, "amount_category": 20}

LOCATION_SCHEMA = T.StructType([
    T.StructField("location_key", T.LongType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("country_name", T.StringType(), False),
    T.StructField("region", T.StringType()),
    T.StructField("division", T.StringType()),
])

DATE_DIM_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("week_of_year", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("control_id", T.LongType(), False),
    T.StructField("process_name", T.StringType()),
    T.StructField("last_run_timestamp", TS),
    T.StructField("last_offset", T.IntegerType()),
    T.StructField("records_processed", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

# Process name under which pipeline runs are recorded in the ledger.
PROCESS_NAME = "public_assistance_etl"

# Name of the array of records in an API page.
RECORD_ARRAY = "PublicAssistanceFundedProjectsDetails"
PAGE_SIZE = 100

# Amount bands of the project fact.
SMALL_BELOW = 10000
MEDIUM_BELOW = 100000
LARGE_ABOVE = 100000
