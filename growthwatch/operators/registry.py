"""Build client records from the companies table and upsert them into the client registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.operators.companies import is_active, with_state

CLIENT_ATTRIBUTES = ("client_name", "state_code", "city", "phone")


def deduplicate_active_companies(companies: DataFrame) -> DataFrame:
    """Keep one active company per tax id: the last when sorted by city, short name and company id.

    Uses an aggregation rather than a window, so skewed tax ids are combined map-side and streams are supported.
    """
    selected_company = F.max(
        F.struct("city", "short_name", "company_id", "legal_name", "municipality_id")
    )
    return (
        companies.where(is_active() & F.col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(
            *[
                selected_company[name].alias(name)
                for name in ("legal_name", "city", "municipality_id")
            ]
        )
    )


def to_registry_rows(df: DataFrame) -> DataFrame:
    """Convert rows to the registry schema.

    The legal name becomes `client_name`. `phone` is required and defaults to an empty string. NaN values,
    which mark missing data in DataFrames converted from pandas, become null.
    """
    df = df.withColumnRenamed("legal_name", "client_name")
    dtypes = dict(df.dtypes)

    def cast_to_string(name: str) -> Column:
        value = (
            F.nanvl(name, F.lit(None))
            if dtypes[name] in ("float", "double")
            else F.col(name)
        )
        return value.cast("string")

    phone = (
        F.coalesce(cast_to_string("phone"), F.lit(""))
        if "phone" in dtypes
        else F.lit("")
    )
    string_columns = [
        cast_to_string(name).alias(name)
        for name in ("tax_id", "client_name", "state_code", "city")
    ]
    return df.select(*string_columns, phone.alias("phone"))


def client_batch(
    companies: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Build the registry upsert batch from active companies, with one row per tax id."""
    return to_registry_rows(
        with_state(deduplicate_active_companies(companies), municipalities, states)
    )


def compare_clients(
    registry: DataFrame, batch: DataFrame, overwrite: Sequence[str] = CLIENT_ATTRIBUTES
) -> DataFrame:
    """Return the registry after upserting the batch, with each row's `change_type` and `changed_columns`.

    New clients take all values from the batch; existing clients update only the `overwrite` columns,
    even if the new value is null. Clients missing from the batch are marked `absent` and left unchanged.
    """
    if unknown := set(overwrite) - set(CLIENT_ATTRIBUTES):
        raise InvalidParameterError(
            f"cannot overwrite {sorted(unknown)}; the registry's attributes are {CLIENT_ATTRIBUTES}"
        )
    stored = F.col("stored")
    proposed = F.col("proposed")
    joined = registry.select(
        "tax_id", F.struct(*CLIENT_ATTRIBUTES).alias("stored")
    ).join(
        batch.select("tax_id", F.struct(*CLIENT_ATTRIBUTES).alias("proposed")),
        "tax_id",
        "full",
    )
    merged = [
        (
            F.coalesce(proposed, stored)
            if name in overwrite
            else F.coalesce(stored, proposed)
        )[name].alias(name)
        for name in CLIENT_ATTRIBUTES
    ]
    is_matched = stored.isNotNull() & proposed.isNotNull()
    changed_names = [
        F.when(is_matched & ~stored[name].eqNullSafe(proposed[name]), name)
        for name in CLIENT_ATTRIBUTES
        if name in overwrite
    ]
    changed_columns = F.concat_ws(",", *changed_names)
    change_type = (
        F.when(stored.isNull(), "insert")
        .when(proposed.isNull(), "absent")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    return joined.select(
        "tax_id",
        *merged,
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )


def changed_clients(
    registry: DataFrame, batch: DataFrame, overwrite: Sequence[str] = CLIENT_ATTRIBUTES
) -> DataFrame:
    """Return only the inserted and updated rows from `compare_clients`."""
    return compare_clients(registry, batch, overwrite).where(
        F.col("change_type").isin("insert", "update")
    )
