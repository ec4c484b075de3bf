"""Enrich rows with company attributes. Rows with no match in the companies table are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVE_STATUS = "A"


def is_active() -> Column:
    """Return a null-safe predicate that checks whether `status` exactly matches `ACTIVE_STATUS`."""
    return F.col("status").eqNullSafe(ACTIVE_STATUS)


def join_companies(df: DataFrame, companies: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to `companies`, regardless of status, and add the given company columns."""
    return df.join(companies.select("company_id", *attributes), "company_id")


def with_state(
    df: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Add the `state_code` of each row's municipality, or null if the municipality or its state is unknown."""
    state_codes = municipalities.join(states, "state_id").select(
        "municipality_id", "state_code"
    )
    return df.join(state_codes, "municipality_id", "left")
