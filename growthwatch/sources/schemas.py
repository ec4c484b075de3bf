"""Input table schemas and the validation applied to every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.errors import SchemaMismatchError
from growthwatch.functions.money import MONEY

# Column names and their Spark SQL types, in order.
Schema = dict[str, str]


def _snapshots(total_type: str) -> Schema:
    return {
        "snapshot_id": "bigint",
        "tax_id": "string",
        "total": total_type,
        "snapshot_ts": "timestamp_ntz",
    }


SCHEMAS: dict[str, Schema] = {
    "companies": {
        "company_id": "bigint",
        "tax_id": "string",
        "short_name": "string",
        "legal_name": "string",
        "city": "string",
        "municipality_id": "bigint",
        "status": "string",
    },
    "municipalities": {"municipality_id": "bigint", "state_id": "bigint"},
    "states": {"state_id": "bigint", "state_code": "string"},
    "employees": {"company_id": "bigint", "employee_id": "bigint", "hired_on": "date"},
    "employee_leaves": {
        "company_id": "bigint",
        "employee_id": "bigint",
        "leave_type": "int",
        "leave_date": "date",
    },
    "purchase_docs": {
        "company_id": "bigint",
        "doc_date": "date",
        "amount": MONEY,
        "booked_at": "timestamp_ntz",
    },
    "sales_docs": {
        "company_id": "bigint",
        "doc_id": "bigint",
        "doc_date": "date",
        "amount": MONEY,
        "booked_at": "timestamp_ntz",
    },
    "client_registry": {
        "tax_id": "string",
        "client_name": "string",
        "state_code": "string",
        "city": "string",
        "phone": "string",
    },
    "headcount_snapshots": _snapshots("bigint"),
    "purchase_snapshots": _snapshots(MONEY),
    "sales_snapshots": _snapshots(MONEY),
    "alert_routes": {
        "metric": "string",
        "sender": "string",
        "recipients": "array<string>",
        "subject": "string",
        "title": "string",
    },
}

EMPLOYEE_KEY = ["company_id", "employee_id"]
# A new office has none of these tables yet, so a missing one is read as empty.
OPTIONAL_TABLES = frozenset(
    {"client_registry", "headcount_snapshots", "purchase_snapshots", "sales_snapshots"}
)


def validate_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the table's declared columns, or raise an error listing every missing or mistyped column.

    Nothing is cast: a tax id stored as a number has already lost its leading zeros, and an amount
    stored as a double has already lost precision. Extra columns are ignored.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(*SCHEMAS[table])


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(data_type).alias(column)
        for column, data_type in schema.items()
    ]
    return spark.range(0).filter(F.lit(False)).select(*columns)
