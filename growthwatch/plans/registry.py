"""Jobs that sync the client registry with the companies table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.concurrency import beside
from growthwatch.operators.companies import is_active
from growthwatch.operators.registry import (
    CLIENT_ATTRIBUTES,
    changed_clients,
    compare_clients,
)
from growthwatch.plans.office import DataContext
from growthwatch.sources.books import Source


def sync_registry(
    context: DataContext,
    overwrite: Sequence[str] = CLIENT_ATTRIBUTES,
    label: str | None = None,
) -> None:
    """Upsert new and changed clients, or write all clients on the first sync. Skip if `label` is already stored."""
    registry = context.workspace.registry
    if label in registry.labels():
        return
    companies, *_ = context.books.open(
        "companies", "municipalities", "states", "client_registry"
    )
    merge, write = (
        (changed_clients, registry.upsert)
        if registry.exists()
        else (compare_clients, registry.replace)
    )
    quarantine = context.workspace.quarantine("companies_without_tax_id")
    with beside(
        context.spark,
        partial(quarantine.replace, companies.filter(is_active() & F.isnull("tax_id"))),
    ):
        clients = merge(context.registry(), context.client_batch(), overwrite)
    write(clients, label or uuid.uuid4().hex)


def registry_sync(
    spark: SparkSession,
    source: Source,
    *,
    overwrite: Sequence[str] = CLIENT_ATTRIBUTES,
    workspace: str | None = None,
) -> DataFrame:
    """Upsert the active companies into the workspace's client registry by tax id, and return the registry.

    The registry is stored under `<workspace>/registry` and initialised from the source registry, if any.
    Clients are never deleted. The companies table has no phone numbers, so overwriting `phone` clears
    it. Active companies without a tax id are quarantined.
    """
    context = DataContext(spark, source, workspace)
    sync_registry(context, overwrite)
    return context.workspace.registry.read()


def registry_sync_keep_phone(
    spark: SparkSession,
    source: Source,
    *,
    overwrite: Sequence[str] = ("client_name", "state_code", "city"),
    workspace: str | None = None,
) -> DataFrame:
    """Sync the client registry, preserving existing phone numbers."""
    return registry_sync(spark, source, overwrite=overwrite, workspace=workspace)


def registry_sync_changes(
    spark: SparkSession,
    source: Source,
    *,
    overwrite: Sequence[str] = CLIENT_ATTRIBUTES,
    workspace: str | None = None,
) -> DataFrame:
    """Sync the client registry and return only the upserted rows, as a change feed for downstream replicas.

    Each row is an `insert` or an `update`, with the changed columns and the client's current values.
    """
    context = DataContext(spark, source, workspace)
    label = uuid.uuid4().hex
    context.books.open("companies", "municipalities", "states", "client_registry")
    context.import_registry()
    previous_registry = context.registry()
    sync_registry(context, overwrite, label)
    return changed_clients(
        previous_registry, context.workspace.registry.written_as(label)
    )


def registry_change_preview(
    spark: SparkSession,
    source: Source,
    *,
    overwrite: Sequence[str] = CLIENT_ATTRIBUTES,
    workspace: str | None = None,
) -> DataFrame:
    """Dry-run a sync, showing which clients would be inserted, updated or left unchanged."""
    context = DataContext(spark, source, workspace)
    changes = compare_clients(context.registry(), context.client_batch(), overwrite)
    return changes.select("tax_id", "change_type", "changed_columns")
